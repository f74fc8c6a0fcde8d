"""Verify candidates by computing exact overlaps between shingle sets.

A family's own sets (the probe side, flagged ``is_host``) are compared with its candidate sets (the
indexed side) in tiles of bounded size. Each tile computes full overlaps only for its most central
probe set. The other probe sets are highly similar to it, so their overlaps are derived from the few
shingles that differ. A tile returns one row per linked set rather than one per pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from kerbline.llm.arrays import (
    counts_to_offsets,
    expand_ranges,
    factorize,
    from_list_array,
    offsets_to_segment_ids,
    segment_sums,
)
from kerbline.llm.jaccard.shingles import SimilarityConfig, shingle_sets
from kerbline.operators.skew import count_per_key, salted_join
from kerbline.storage import materialize

# Target weight of each side of a tile. A set's weight is its shingle count plus a fixed overhead.
TILE_WEIGHT = 1 << 19
_PER_SET_OVERHEAD = 512


def find_similarity_links(
    visitors: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Return rows of ``id``, a ``root`` it is connected to, and a partial ``n_links`` count.

    ``visitors`` has one row per set and ``home`` family it must be compared with, including its own
    ``family``. Texts are joined only after tiles are assigned. Unless ``count_links`` is set, a
    family too large for one tile first compares a central pivot set with all its candidates. Sets
    linked to the pivot are already connected and are not compared with each other, which keeps the
    work linear for very large groups of near-duplicates.
    """
    compare = partial(_compare_groups, texts, similarity)
    in_home_family = col("family") == col("home")
    visitors = visitors.withColumn("at_home", in_home_family)
    pivot_id = max_by("id", struct(col("rest") / col("size"), "id")).alias("id")
    family_stats = (
        visitors.filter(in_home_family)
        .groupBy("home")
        .agg(pivot_id, _n_tiles(in_home_family).alias("tiles"))
    )
    pivots = family_stats.filter("tiles > 1").select("home", "id")
    if count_links or pivots.isEmpty():
        return compare(visitors, (in_home_family, lit(True)))

    def mark_sets(sets: DataFrame) -> DataFrame:
        marks = sets.select("home", "id", lit(True).alias("mark")).distinct()
        return materialize(visitors.join(marks, ["home", "id"], "left"))

    is_marked = col("mark").isNotNull()
    pivot_links = compare(mark_sets(pivots), (is_marked, lit(True)))
    remaining_comparisons = (in_home_family, ~is_marked), (
        in_home_family & ~is_marked,
        ~in_home_family & is_marked,
    )
    return pivot_links.union(compare(mark_sets(pivot_links), *remaining_comparisons))


def _n_tiles(condition: Column) -> Column:
    return ceil(F.sum(when(condition, col("size") + _PER_SET_OVERHEAD)) / TILE_WEIGHT)


def _compare_groups(
    texts: DataFrame,
    similarity: SimilarityConfig,
    visitors: DataFrame,
    *meetings: tuple[Column, Column]
) -> DataFrame:
    """Compare sets within each ``home`` group, once per pair of predicates in ``meetings``.

    The first predicate of a pair selects the probe side, and the second the indexed side.
    """
    side_tags = [
        when(
            predicate,
            struct(
                lit(comparison_idx).alias("meeting"), lit(is_probe).alias("is_host")
            ),
        )
        for comparison_idx, predicates in enumerate(meetings)
        for is_probe, predicate in zip((True, False), predicates, strict=True)
    ]
    tagged_sets = visitors.select("*", inline(array_compact(array(*side_tags))))
    keys = ["home", "meeting"]
    is_probe = col("is_host")
    grid_shape = _n_tiles(is_probe).alias("rows"), _n_tiles(~is_probe).alias("columns")
    grids = materialize(
        count_per_key(tagged_sets, keys, *grid_shape).filter("rows > 0 AND columns > 0")
    )

    def assign_tile_indices(is_partitioned: Column, n_tiles_col: str) -> Column:
        hash_bucket = array(pmod(xxhash64("id"), col(n_tiles_col)))
        return explode(
            when(is_partitioned, hash_bucket).otherwise(
                sequence(lit(0), col(n_tiles_col) - 1)
            )
        )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(similarity, tile)

    tile_keys = [*keys, "row", "column"]
    tile_assignments = materialize(
        salted_join(tagged_sets, grids, keys, ["id"], counts=grids)
        .withColumn("row", assign_tile_indices(is_probe, "rows"))
        .withColumn("column", assign_tile_indices(~is_probe, "columns"))
        .select(*tile_keys, "id", "copies", "is_host", "at_home")
    )
    tiles = salted_join(tile_assignments, texts, ["id"], tile_keys).groupBy(tile_keys)
    return materialize(
        tiles.applyInArrow(link_tile, "home long, id long, root long, n_links long")
    )


def _find_tile_links(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    ids, first_rows, row_to_node = np.unique(
        tile["id"].to_numpy(), return_index=True, return_inverse=True
    )
    copies, is_probe, in_home_family = (
        tile[name].to_numpy() for name in ("copies", "is_host", "at_home")
    )
    sets = shingle_sets(
        tile["text"].combine_chunks().take(first_rows), similarity.words
    ).take(row_to_node)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    probe_rows = np.flatnonzero(is_probe)
    indexed_rows = np.flatnonzero(~is_probe)
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    overlaps_per_probe = incremental_overlaps(
        sets.take(probe_rows), sets.take(indexed_rows)
    )
    for probe, overlaps in zip(probe_rows, overlaps_per_probe, strict=True):
        linked = indexed_rows[
            overlaps >= similarity.overlap_needed(sizes[probe], sizes[indexed_rows])
        ]
        linked = linked[row_to_node[linked] != row_to_node[probe]]
        # Same-family pairs are also compared in reverse, which counts the link for the probe set.
        n_links[row_to_node[linked]] += copies[probe]
        n_links[row_to_node[probe]] += copies[linked[~in_home_family[linked]]].sum()
        roots_to_merge = roots[row_to_node[np.append(linked, probe)]]
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    linked_nodes = np.flatnonzero(np.bincount(roots)[roots] > 1)
    home = pa.repeat(tile["home"][0], len(linked_nodes))
    return pa.table(
        {
            "home": home,
            "id": ids[linked_nodes],
            "root": ids[roots[linked_nodes]],
            "n_links": n_links[linked_nodes],
        }
    )


def incremental_overlaps(
    probe_sets: pa.ListArray, indexed_sets: pa.ListArray
) -> Iterator[np.ndarray]:
    """For each probe set, yield the number of shingles it shares with each indexed set."""
    if not len(probe_sets):
        return
    (probe_tokens, probe_offsets), (indexed_tokens, indexed_offsets) = from_list_array(
        probe_sets
    ), from_list_array(indexed_sets)
    vocabulary, token_ids = factorize(np.concatenate([probe_tokens, indexed_tokens]))
    probe_tokens, indexed_tokens = (
        token_ids[: len(probe_tokens)],
        token_ids[len(probe_tokens) :],
    )
    postings = offsets_to_segment_ids(indexed_offsets)[np.argsort(indexed_tokens)]
    posting_offsets = counts_to_offsets(
        np.bincount(indexed_tokens, minlength=len(vocabulary))
    )

    def count_overlaps(query_tokens: np.ndarray) -> np.ndarray:
        _, entries = expand_ranges(
            posting_offsets[query_tokens], posting_offsets[query_tokens + 1]
        )
        return np.bincount(postings[entries], minlength=len(indexed_sets))

    token_scores = 2 * np.bincount(probe_tokens) - len(probe_sets)
    medoid_idx = segment_sums(token_scores[probe_tokens], probe_offsets).argmax()
    base_tokens = probe_tokens[
        probe_offsets[medoid_idx] : probe_offsets[medoid_idx + 1]
    ]
    base_overlaps = count_overlaps(base_tokens)
    position_in_base = np.full(len(vocabulary), -1)
    position_in_base[base_tokens] = np.arange(len(base_tokens))
    for start, end in pairwise(probe_offsets):
        tokens = probe_tokens[start:end]
        positions = position_in_base[tokens]
        added = tokens[positions < 0]
        removed = np.delete(base_tokens, positions[positions >= 0])
        yield base_overlaps + count_overlaps(added) - count_overlaps(removed)
