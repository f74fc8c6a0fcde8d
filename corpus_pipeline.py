"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes the Spark session, the output of the previous stage, and the data directory, which
also contains ``labels`` and ``benchmark``. All stages except the last preserve the input columns.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from kerbline.llm.corpus import read_quality_training_labels, read_corpus_table
from kerbline.llm.decontamination import drop_contaminated, find_contaminated_spans
from kerbline.llm.frames import pack_row
from kerbline.llm.jaccard.join import drop_near_duplicates
from kerbline.llm.jaccard.shingles import SimilarityConfig
from kerbline.llm.line_dedup import drop_repeated_lines
from kerbline.llm.piece_codec import encode_and_check
from kerbline.llm.pieces import load_vocabulary
from kerbline.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, score_quality
from kerbline.storage import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold.

    Null and empty texts are scored like any other. If there are no labels, all documents are kept.
    """
    model = fit_quality_model(docs, read_quality_training_labels(spark, sf_dir))
    scored_df = score_quality(docs.select(pack_row(docs), "text"), model)
    return scored_df.filter(col("score") >= MIN_QUALITY_SCORE).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in three or more documents and update ``n_chars``.

    Documents that become blank are dropped. Those with no lines removed are unchanged, even if null.
    """
    is_unchanged = col("n_dropped") == 0
    text = when(is_unchanged, col("text")).otherwise(col("kept_text"))
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        new_length = length("kept_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(new_length)
        )
    row_without_text = pack_row(docs).withField("text", lit("")).alias("row")
    deduped_df = drop_repeated_lines(docs.select(row_without_text, "doc_id", "text"))
    filtered_df = deduped_df.filter(is_unchanged | col("kept_text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the lowest id per group.

    Texts with no words are kept. Duplicate ids are reduced to one row, and null ids are dropped.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(
        docs,
        find_contaminated_spans(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip``; null yields no tokens."""
    return encode_and_check(docs, load_vocabulary(spark)).drop("text")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replaces=docs)
    return docs
