"""Cluster and deduplicate documents that are exact or near-duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from kerbline.llm.frames import quoted_col, pack_row, sanitize_text
from kerbline.llm.jaccard.candidates import find_candidate_families, build_prefix_index
from kerbline.llm.jaccard.components import find_component_roots
from kerbline.llm.jaccard.links import find_similarity_links
from kerbline.llm.jaccard.shingles import SimilarityConfig, with_prefixes
from kerbline.operators.skew import count_per_key, salted_join
from kerbline.session import changed_settings
from kerbline.storage import materialize

# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_KEYS = ["id", "variant"]
_MAX_BITMAP_WORDS = 1 << 22


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    set of distinct shingles; a text shorter than the shingle width is a single shingle. Documents
    that meet the similarity threshold are linked, and ``component_id`` is the minimum ID in the
    document's connected component. The join is exact: no link is missed or approximated.

    ``count_links`` adds ``n_links``, the number of other documents each one is linked to. This
    requires every pairwise overlap in a group of near-duplicates, while clustering needs only a few.

    Null, empty and blank texts have an empty set and no links. IDs must be integers. Rows with a
    null ID are dropped, and rows sharing an ID are deduplicated to the text with the lowest hash.
    """
    texts = (
        docs.select(
            quoted_col(id_col).cast("long").alias("id"),
            sanitize_text(text_col).alias("text"),
        )
        .filter(col("id").isNotNull())
        .withColumn("variant", xxhash64("text"))
    )
    with changed_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        summaries = materialize(with_prefixes(texts, similarity))
        min_variant = F.min(struct("variant", "size", "digest")).alias("chosen")
        unique_docs = materialize(
            summaries.groupBy("id").agg(min_variant).select("id", "chosen.*")
        )
        # Deduplicate identical shingle sets, using the minimum ID as the representative.
        representative = F.min(struct(*_ROW_KEYS)).alias("lowest")
        sets = count_per_key(unique_docs.filter("size > 0"), ["digest"], representative)
        sets = materialize(sets.select("digest", "n_rows", "lowest.*"))
        prefixes = (
            summaries.drop("digest")
            .join(sets, _ROW_KEYS, "left_semi")
            .dropDuplicates(_ROW_KEYS)
        )
        prefixes = materialize(prefixes, replaces=summaries)
        entries = materialize(
            build_prefix_index(prefixes, similarity), replaces=prefixes
        )

        assignments = _assign_comparison_groups(
            entries, materialize(find_candidate_families(entries, similarity))
        )
        candidate_sets = assignments.join(
            sets.select(*_ROW_KEYS, col("n_rows").alias("copies")), "id"
        )
        candidate_sets = materialize(candidate_sets, replaces=entries)
        links = find_similarity_links(
            candidate_sets,
            _join_candidate_texts(candidate_sets, texts),
            similarity,
            count_links,
        )
        sets = sets.join(find_component_roots(links), "id", "left")

    result_cols = [coalesce("root", "id").alias("lowest")]
    if count_links:
        sets = sets.join(
            links.groupBy("id").agg(F.sum("n_links").alias("others")), "id", "left"
        )
        result_cols.append(expr("coalesce(others, 0) + n_rows - 1").alias("n_links"))
    clusters = salted_join(
        unique_docs, sets.select("digest", *result_cols), ["digest"], ["id"], "left"
    )
    return clusters.select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("lowest", "id").alias("component_id"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum ID in each cluster from :func:`cluster_near_duplicates`.

    Rows without words are kept, since they match no other row. Rows with a null ID are dropped.
    """
    clusters = cluster_near_duplicates(
        docs, similarity, id_col=id_col, text_col=text_col
    )
    root_ids = materialize(
        clusters.filter("doc_id = component_id").select(col("doc_id").alias("id"))
    )
    text_hash = xxhash64(sanitize_text(text_col)).alias("variant")
    packed = docs.select(
        pack_row(docs), quoted_col(id_col).cast("long").alias("id"), text_hash
    )
    min_hash_row = min_by("row", "variant").alias("row")
    return packed.groupBy("id").agg(min_hash_row).join(root_ids, "id").select("row.*")


def _assign_comparison_groups(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per candidate set and ``home`` family it must be compared with."""
    members = materialize(
        entries.groupBy("family", "id", "size").agg(F.max("rest").alias("rest"))
    )
    family_sizes = count_per_key(members, ["family"])
    home_families = (
        family_sizes.filter("n_rows > 1")
        .select("family")
        .union(candidates.select("home"))
    )
    family_pairs = candidates.union(
        home_families.distinct().select(col("family").alias("home"), "family")
    )
    return salted_join(members, family_pairs, ["family"], ["id"], counts=family_sizes)


def _join_candidate_texts(candidate_sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up and materialize the ``text`` for each candidate ``id``.

    A bounded-size bitmap of hashed IDs filters out most other texts before the shuffle.
    """
    n_words = min(candidate_sets.count() // 2 + 1, _MAX_BITMAP_WORDS)
    word_idx = pmod(shiftright(xxhash64("id"), 6), n_words)
    bit_mask = expr("shiftleft(1L, int(xxhash64(id) & 63))")
    bitmap = candidate_sets.groupBy(word_idx.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    prefiltered = texts.withColumn("word", word_idx).join(broadcast(bitmap), "word")
    prefiltered = prefiltered.filter(bit_mask.bitwiseAND(col("bits")) != 0)
    # Use an inner join because Spark would push a semi join below the bitmap filter.
    candidate_texts = prefiltered.join(
        candidate_sets.select(_ROW_KEYS).distinct(), _ROW_KEYS
    )
    return materialize(candidate_texts.dropDuplicates(_ROW_KEYS).select("id", "text"))
