"""Spark jobs that run the corpus operators on a data directory.

The directory contains the tables ``documents`` (``doc_id``, ``text``, ``lang``), ``labels``
(``doc_id``, ``quality``), ``pages`` (``page_id``, ``url``, ``html``) and ``benchmark``
(``item_id``, ``text``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from kerbline.llm.corpus import (
    is_held_out,
    read_quality_training_labels,
    read_corpus_table,
)
from kerbline.llm.decontamination import ContaminationConfig, find_contaminated_spans
from kerbline.llm.jaccard.join import cluster_near_duplicates
from kerbline.llm.jaccard.shingles import SimilarityConfig
from kerbline.llm.language import fit_language_models, identify_language
from kerbline.llm.line_dedup import drop_repeated_lines
from kerbline.llm.main_text import extract_main_text
from kerbline.llm.piece_codec import encode_and_check
from kerbline.llm.pieces import Segmentation, load_vocabulary
from kerbline.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, score_quality
from kerbline.llm.sharding import assign_shards, write_shards
from kerbline.llm.token_counts import count_tokens
from kerbline.llm.winnowing import GRAM, WINDOW, with_fingerprints

_RECORD_HEADER_BYTES = 16


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = 40,
    seed: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Shuffle all documents into shards whose row counts differ by at most one.

    Writes the shards to ``out_dir`` if it is set. Returns the shard manifest: each document's
    ``shard`` and ``slot``, its ``size`` (UTF-8 bytes plus 16) and the CRC-32 of its text. Null text
    is treated as empty. ``law`` is the balancing criterion. ``grown_shard`` is null because adding
    a shard requires a full reshuffle.
    """
    sharded_df = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards, seed=seed
    )
    if out_dir:
        sharded_df = write_shards(sharded_df, out_dir)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def score_document_quality(
    spark: SparkSession,
    data_dir: str,
    min_score: float = MIN_QUALITY_SCORE,
    max_rows: int = 10_000,
) -> DataFrame:
    """Score document quality with a classifier trained on up to ``max_rows`` labelled documents.

    ``predicted`` is 1 when the score is at least ``min_score``. The 20% of rows marked ``held_out``
    are excluded from training, so they can be used to evaluate the classifier.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_quality_training_labels(spark, data_dir), max_rows
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out("quality").alias("held_out"),
        "score",
        (col("score") >= min_score).cast("int").alias("predicted"),
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    segmentation: Segmentation = "model",
) -> DataFrame:
    """Count SentencePiece tokens per document, returning ``doc_id`` and ``n_tokens``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = load_vocabulary(spark, model_path, segmentation)
    return count_tokens(docs, vocabulary).select("doc_id", "n_tokens")


def identify_document_languages(
    spark: SparkSession, data_dir: str, order: int = 4
) -> DataFrame:
    """Predict each document's language with character n-gram models trained on the corpus.

    The 25% of rows marked ``held_out`` are excluded from training. ``lang_pred`` is ``und`` for
    text without letters, and ``rejected`` flags texts that fit even the best model poorly.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    models = fit_language_models(docs.filter(~is_held_out("language")), order)
    held_out = is_held_out("language").alias("held_out")
    return identify_language(docs, models).select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def group_similar_documents(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(words=3, percent=90),
) -> DataFrame:
    """Cluster near-duplicate documents into connected components, labelled by their minimum id.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``.
    """
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), similarity
    )


def fingerprint_documents(
    spark: SparkSession, data_dir: str, gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Compute winnowing fingerprints, returning ``doc_id``, ``hashes`` and their ``positions``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_fingerprints(docs, gram, window).select("doc_id", "hashes", "positions")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, returning ``page_id``, ``url``, ``text`` and ``n_chars``."""
    text_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return text_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def flag_contaminated_documents(
    spark: SparkSession,
    data_dir: str,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching spans.

    Returns ``doc_id``, ``contaminated``, ``n_items`` and ``leaks``. ``leaks`` lists the matching
    spans in text order, each with its benchmark item id and edit count.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    spans_df = find_contaminated_spans(
        docs, read_corpus_table(spark, data_dir, "benchmark"), rule
    )
    sorted_spans = sort_array(collect_set(struct("start", "end", "item_id", "edits")))
    spans_by_doc_df = spans_df.groupBy("doc_id").agg(sorted_spans.alias("leaks"))
    return (
        docs.select("doc_id")
        .join(spans_by_doc_df, "doc_id", "left")
        .withColumn("leaks", coalesce("leaks", array()))
        .withColumn("n_items", size(array_distinct("leaks.item_id")))
        .select(
            "doc_id", (col("n_items") > 0).alias("contaminated"), "n_items", "leaks"
        )
    )


def encode_documents(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    segmentation: Segmentation = "model",
) -> DataFrame:
    """Encode each document with a SentencePiece model and decode it to check the round trip.

    Returns ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded_df = encode_and_check(
        docs, load_vocabulary(spark, model_path, segmentation)
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def deduplicate_lines(
    spark: SparkSession, data_dir: str, min_docs: int = 3, min_chars: int = 20
) -> DataFrame:
    """Deduplicate lines across documents and summarize the result for each document.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and the SHA-256 of the remaining text.
    """
    deduped_df = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), min_docs, min_chars
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )
