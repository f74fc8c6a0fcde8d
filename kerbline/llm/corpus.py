"""Corpus table readers and the holdout split of each model."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

# (modulus, remainder) per model: a document is held out if crc32(doc_id) % modulus == remainder.
_HOLDOUT_SPLITS = {"quality": (5, 0), "language": (4, 2)}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(model: Literal["quality", "language"]) -> Column:
    """Return whether ``doc_id`` is in the model's holdout set. Stable as the corpus grows."""
    modulus, remainder = _HOLDOUT_SPLITS[model]
    return crc32(col("doc_id").cast("string")) % modulus == remainder


def read_quality_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality classifier's training labels, excluding held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out("quality"))
