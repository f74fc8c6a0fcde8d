import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.language import ALPHABET_SIZE, fit_language_models, identify_language
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_prose,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

TRAINING_SAMPLES = [
    (generate_prose(n, 10 + n % 60, lang), lang)
    for lang in SYLLABLES
    for n in range(200)
]


def make_labelled_df(spark, records):
    return make_df(spark, "text string, lang string", records)


@pytest.fixture(scope="module")
def models(spark):
    invalid_samples = [(None, "en"), ("", "xx"), ("123", "xx"), ("qqq zzz", None)]
    df = with_conflicting_columns(
        make_labelled_df(spark, TRAINING_SAMPLES + invalid_samples), "gram", "reserved"
    )
    return fit_language_models(df, order=3)


def trigrams(text):
    normalized = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [normalized[i : i + 3] for i in range(len(normalized) - 2)]


def reference_cross_entropy(training_texts, text):
    counts_by_order = [
        Counter(gram for sample in training_texts for gram in trigrams(sample))
    ]
    while len(counts_by_order) < 3:
        counts_by_order.insert(0, Counter(gram[1:] for gram in counts_by_order[0]))
    bits = 0.0
    for gram in trigrams(text):
        prob = 1 / ALPHABET_SIZE
        for order, counts in enumerate(counts_by_order, 1):
            n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
            discount, suffix = n1 / (n1 + 2 * n2), gram[-order:]
            if context_counts := [
                n for ngram, n in counts.items() if ngram[:-1] == suffix[:-1]
            ]:
                discounted_count = max(counts[suffix] - discount, 0)
                prob = (discounted_count + discount * len(context_counts) * prob) / sum(
                    context_counts
                )
        bits -= math.log2(prob)
    return bits / len(trigrams(text))


def test_cross_entropies_match_kneser_ney_reference(models):
    texts = [generate_prose(900, 12, "de"), "Thing, 漢字 & QUEción!"]
    training_sets = [
        [text for text, lang in TRAINING_SAMPLES if lang == name]
        for name in models.models
    ]
    expected = [
        [reference_cross_entropy(training, text) for training in training_sets]
        for text in texts
    ]
    assert list(models.models) == ["de", "en", "es"]
    assert models.cross_entropies(pa.array(texts))[0] == pytest.approx(
        np.array(expected)
    )


def test_pruned_models_are_size_bounded_and_normalized(spark):
    pruned = fit_language_models(
        make_labelled_df(spark, TRAINING_SAMPLES), max_grams=450
    )
    assert all(50 < len(model.grams) <= 150 for model in pruned.models.values())
    for context in (" th", "sch", "漢字 "):
        grams = np.array(
            [
                [*map(ord, context), code_point]
                for code_point in range(1, ALPHABET_SIZE + 1)
            ],
            np.uint32,
        )
        assert [probs.sum() for probs in pruned.probabilities(grams)] == pytest.approx(
            [1] * 3
        )


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, models):
    held_out = [
        (generate_prose(n, 25, lang), lang)
        for lang in SYLLABLES
        for n in range(1000, 1050)
    ]
    held_out.append(
        (f"{generate_prose(1, 2000, 'de')} {generate_prose(1, 100_000, 'es')}", "es")
    )
    predictions = identify_language(
        make_labelled_df(spark, held_out), models
    ).toPandas()
    assert (
        predictions.lang == predictions.lang_pred
    ).all() and predictions.score.between(0.9, 1).all()
    assert predictions.rejected.mean() < 0.08
    unknown_lang_df = make_documents_df(
        spark, ["Съешь же ещё этих булок", "kuusi palaa uudelleen yöllä"]
    )
    assert (
        collect_rows(identify_language(unknown_lang_df, models).select("rejected"))
        == [(True,)] * 2
    )


def test_only_texts_without_letters_are_undetermined(spark, models):
    df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, "́²"]), "score", "lang_pred"
    )
    predictions = identify_language(df, models)
    undetermined_df = predictions.where("lang_pred = 'und'").select(
        "doc_id", "score", "cross_entropy", "rejected"
    )
    assert_rows_equal(undetermined_df, ((n, 0.0, None, True) for n in (0, 1, 2, 4, 7)))
    assert_rows_equal(identify_language(df.limit(0), models), [])


@pytest.mark.parametrize(
    ("training", "result"),
    [([], ("und", 0.0)), ([("abc", "y"), ("abc", "x")], ("x", 0.5))],
)
def test_handles_empty_training_set_and_tied_languages(spark, training, result):
    fitted = fit_language_models(make_labelled_df(spark, training))
    predictions = identify_language(make_documents_df(spark, ["abc"]), fitted)
    assert_rows_equal(predictions.select("lang_pred", "score"), [result])
