import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbline.llm.jaccard import candidates, links
from kerbline.llm.jaccard.components import find_component_roots
from kerbline.llm.jaccard.join import drop_near_duplicates, cluster_near_duplicates
from kerbline.llm.jaccard.shingles import MIN_PREFIX_MATCHES, SimilarityConfig
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def make_near_duplicates():
    """Generate clusters and chains of near-duplicates, with many pairs near any similarity threshold."""
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "a b",
        "a b",
        " A\x0bB\n",
        "b a",
    ]
    for group, n_words in enumerate((6, 12, 25, 60, 60, 150, 400)):
        versions = [generate_prose(group, n_words).split()]
        for _ in range(45):
            words = rng.choice(versions[-3:] if group % 2 else versions)[:]
            for _ in range(rng.randrange(2 + n_words // 60)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = generate_prose(
                    rng.random(), rng.randrange(3)
                ).split()
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [f"{generate_prose(n, n % 9)} {generate_prose(-1, 50)}" for n in range(60)]
    rng.shuffle(texts)
    return texts


def brute_force_similarity_classes(texts, config):
    """Compute the expected ``cluster_near_duplicates`` rows, with link counts, by comparing all pairs."""
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - config.words + 1, 1)) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + config.words]) for start in starts}
        )
    cluster_ids = np.arange(len(shingle_sets))
    n_links = np.zeros(len(shingle_sets), int)
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= config.percent * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            n_links[[i, j]] += 1
            cluster_ids[cluster_ids == cluster_ids[[i, j]].max()] = cluster_ids[
                [i, j]
            ].min()
    columns = (
        range(len(shingle_sets)),
        map(len, shingle_sets),
        cluster_ids.tolist(),
        n_links.tolist(),
    )
    return list(zip(*columns, strict=True))


@pytest.fixture
def tiny_tiles(monkeypatch):
    """Lower the size limits so that small groups and posting lists are split like large ones."""
    monkeypatch.setattr(links, "TILE_WEIGHT", 6000)
    monkeypatch.setattr(candidates, "POSTINGS_PER_PART", 4)


def test_finds_each_similar_pair_exactly_once(spark, tiny_tiles):
    texts = make_near_duplicates()
    config = SimilarityConfig(words=5, percent=80)
    actual = cluster_near_duplicates(
        make_documents_df(spark, texts), config, count_links=True
    )
    assert_rows_equal(actual, brute_force_similarity_classes(texts, config))


def test_skipping_connected_sets_preserves_clusters(spark, tiny_tiles):
    long_text = generate_prose(9, 100_000)
    config = SimilarityConfig(words=3, percent=90)
    texts = [*make_near_duplicates(), long_text, f"{long_text} more"]
    actual = cluster_near_duplicates(make_documents_df(spark, texts), config)
    assert_rows_equal(
        actual, (row[:3] for row in brute_force_similarity_classes(texts, config))
    )


def test_keeps_one_row_per_cluster(spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 200)
    near_duplicates = [(n, f"{text} {n}") for n in range(10, 700)]
    exact_duplicates = [(n, other_text) for n in (*range(-700, -3), -700)]
    records = [
        *near_duplicates,
        *exact_duplicates,
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "SAME"),
    ]
    df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", records), "size", "component_id"
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert_rows_equal(deduped_df.select("doc_id"), [(-700,), (1,), (2,), (3,), (10,)])


def test_long_chain_forms_single_component(spark):
    chain = random.Random(1).sample(range(40), 40)
    pairs = [
        *((max(pair), min(pair)) for pair in zip(chain, chain[1:])),
        (51, 50),
        (51, 50),
    ]
    roots = find_component_roots(make_df(spark, "id long, root long", pairs))
    assert_rows_equal(roots, [*((n, 0) for n in range(1, 40)), (51, 50)])


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 60), st.integers(-15, -1)),
        max_size=60,
    ),
    st.sampled_from([10, 50, 80, 90, 100]),
)
def test_block_skipping_matches_size_and_positional_filters(postings, percent):
    list_ids, sizes, remaining = np.array(sorted(postings), np.int64).reshape(
        -1, 3
    ).T * [[1], [1], [-1]]
    config = SimilarityConfig(percent=percent)
    expected = []
    for entry, probe in combinations(range(len(postings)), 2):
        min_overlap = config.overlap_needed(sizes[probe], sizes[entry])
        min_prefix_overlap = min_overlap - config.suffix_size(sizes[probe])
        passes_positional_filter = (
            min(remaining[probe], remaining[entry]) + MIN_PREFIX_MATCHES
            > min_prefix_overlap
        )
        if (
            list_ids[entry] == list_ids[probe]
            and min_overlap <= sizes[entry]
            and passes_positional_filter
        ):
            expected.append((probe, entry))
    batches = candidates.iter_candidate_pairs(list_ids, sizes, remaining, config)
    pairs = [pair for batch in batches for pair in zip(*batch[:2], strict=True)]
    assert sorted(pairs) == sorted(expected)


SETS_STRATEGY = st.lists(st.sets(st.integers(0, 12), min_size=1), max_size=6)


@given(SETS_STRATEGY, SETS_STRATEGY)
def test_incremental_overlaps_are_exact(left_sets, right_sets):
    arrays = (
        pa.array(map(list, sets), pa.list_(pa.int64()))
        for sets in (left_sets, right_sets)
    )
    actual = links.incremental_overlaps(*arrays)
    assert [row.tolist() for row in actual] == [
        [len(left & right) for right in right_sets] for left in left_sets
    ]
