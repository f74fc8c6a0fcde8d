import random

import numpy as np
import pytest

from kerbline.errors import InputError
from kerbline.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contaminated_spans,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

BENCHMARK_ITEM = generate_prose(1, 45).rstrip(",.")


def make_benchmark_df(spark, *texts):
    return make_df(spark, "item_id long, text string", enumerate(texts))


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return int(costs.min())


@pytest.mark.parametrize("index_chars", [10_000, 100])
def test_filtered_search_matches_full_alignment(spark, index_chars):
    rng = random.Random(5)

    def random_string(count):
        return "".join(rng.choices("abcd", k=count))

    def mutate(text):
        for _ in range(rng.randrange(12)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + random_string(rng.randrange(2))
                + text[pos + rng.randrange(2) :]
            )
        return (
            random_string(rng.choice([0, 3, 50]))
            + text
            + random_string(rng.choice([0, 50]))
        )

    items = [random_string(length) for length in (24, 33, 40, 41, 75)]
    texts = [mutate(rng.choice(items)) for _ in range(150)]
    expected = {}
    for item_id, item in enumerate(items):
        length = min(len(item), 40)
        starts = [*range(0, len(item) - length, 10), len(item) - length]
        for doc_id, text in enumerate(texts):
            edits = min(
                substring_edit_distance(item[start : start + length], text)
                for start in starts
            )
            if edits <= length * 12 // 100:
                expected[doc_id, item_id] = edits
    config = ContaminationConfig(
        passage_chars=40, stride=10, edit_percent=12, min_chars=20, gram=5
    )
    spans = find_contaminated_spans(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, *items),
        config,
        index_chars,
    )
    assert 40 < len(expected) < 140
    actual = spans.groupBy("doc_id", "item_id").min("edits")
    assert_rows_equal(actual, ((*pair, edits) for pair, edits in expected.items()))


def test_finds_spans_regardless_of_case_spacing_and_offset(spark):
    prefix = generate_prose(2, 100_000, "es") + " "
    reformatted = BENCHMARK_ITEM.upper().replace(" ", " -\n")
    texts = [
        prefix + BENCHMARK_ITEM,
        f"«{reformatted}»",
        BENCHMARK_ITEM[:150],
        BENCHMARK_ITEM[:60],
        BENCHMARK_ITEM[60:120],
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_benchmark_df(
        spark, None, "", "too short to tell", BENCHMARK_ITEM
    )
    spans = sorted(
        collect_rows(
            find_contaminated_spans(
                make_documents_df(spark, texts).coalesce(1), benchmark_df
            )
        )
    )
    assert [span[:2] for span in spans] == [(0, 3), (1, 3), (2, 3)]
    assert spans[0][2:] == (len(prefix), len(texts[0]), 0)
    assert spans[1][2:] == (1, 1 + len(reformatted), 0)


def test_highly_repetitive_text_is_processed_in_chunks(spark):
    spans = find_contaminated_spans(
        make_documents_df(spark, ["ab" * 8_000]), make_benchmark_df(spark, "ab" * 50)
    )
    assert_rows_equal(spans, [(0, 0, 0, 16_000, 0)])


def test_drops_contaminated_rows_and_their_duplicates(spark):
    records = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, None),
        (3, "clean"),
        (3, "clean"),
    ]
    df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", records), "leaking", "item_id"
    )
    clean_df = drop_contaminated(
        df,
        find_contaminated_spans(
            df, make_benchmark_df(spark, BENCHMARK_ITEM, BENCHMARK_ITEM)
        ),
    )
    assert clean_df.columns == df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), records[3:])


def test_empty_inputs_return_no_spans(spark):
    assert_rows_equal(
        find_contaminated_spans(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEM)
        ),
        [],
    )
    assert_rows_equal(
        find_contaminated_spans(
            make_documents_df(spark, [BENCHMARK_ITEM]), make_benchmark_df(spark)
        ),
        [],
    )


def test_rejects_config_that_violates_qgram_lemma():
    with pytest.raises(InputError, match="shorten the gram"):
        ContaminationConfig(edit_percent=20)
