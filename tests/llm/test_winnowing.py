import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from kerbline.llm.arrays import HASH_BASE, rolling_hashes
from kerbline.llm.winnowing import fingerprint_similarity, winnow, with_fingerprints
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    make_df,
    values,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


@given(st.lists(st.integers(0, 0x10FFFF), max_size=30), st.integers(1, 20))
def test_rolling_hashes_match_polynomial_hash(code_points, width):
    windows = (
        code_points[start : start + width]
        for start in range(len(code_points) - width + 1)
    )
    expected = [
        sum(p * HASH_BASE**n for n, p in enumerate(reversed(w))) % 2**64
        for w in windows
    ]
    assert rolling_hashes(np.array(code_points, np.uint32), width).tolist() == expected


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_winnow_selects_rightmost_minimum_per_window(hashes, window_size):
    width = min(window_size, len(hashes))
    windows = (
        range(start, start + width) for start in range(len(hashes) - width + 1) if width
    )
    expected = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    assert winnow(np.array(hashes, np.uint64) << 32, window_size).tolist() == sorted(
        expected
    )


def test_detects_and_locates_shared_passage_at_guarantee_threshold(spark):
    passages = [generate_prose(seed, 30).replace(" ", "")[:32] for seed in range(40)]
    padded_texts = [
        f"{generate_prose(n, n, 'es')}  \n {passage.upper()}!"
        for n, passage in enumerate(passages)
    ]
    texts = ["".join(passages), *padded_texts]
    rows = (
        with_fingerprints(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    source, *candidates = (
        dict(zip(row.hashes, row.positions, strict=True)) for row in rows
    )
    for text, candidate in zip(padded_texts, candidates, strict=True):
        assert source.keys() & candidate.keys()
        for shared_hash in source.keys() & candidate.keys():
            assert (
                texts[0][source[shared_hash] :][:16]
                == text[candidate[shared_hash] :][:16].lower()
            )


def test_fingerprints_edge_case_and_duplicate_texts(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "hashes"
    )
    hashes = values(with_fingerprints(docs_df), "hashes")
    assert hashes[: len(EDGE_CASE_TEXTS)] == hashes[len(EDGE_CASE_TEXTS) :]
    assert [len(doc_hashes) for doc_hashes in hashes[:6]] == [0, 0, 0, 1, 1, 1]
    assert_rows_equal(with_fingerprints(docs_df.limit(0)), [])


def test_fingerprint_similarity_is_jaccard(spark):
    pairs = [([1, 2, 2, 3], [2, 3, 4]), ([], []), ([], [1])]
    df = make_df(spark, "one array<long>, other array<long>", pairs)
    assert_rows_equal(
        df.select(fingerprint_similarity("one", "other")), [(0.5,), (1.0,), (0.0,)]
    )
