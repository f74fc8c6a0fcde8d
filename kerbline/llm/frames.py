"""DataFrame helpers for preserving input columns and processing text in small blocks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.llm.arrays import slice_by_weight

TextBatchFn = Callable[[pa.Array], Sequence]

_BLOCK_BYTES = 1 << 20
_BYTES_PER_ROW = 256


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(quoted_col(name)), lit(""))


def pack_row(df: DataFrame, *exclude: str) -> Column:
    """Pack all columns except ``exclude`` into a ``row`` struct to avoid name collisions."""
    cols = [quoted_col(name) for name in df.columns if name.lower() not in exclude]
    return struct(*cols).alias("row")


def iter_text_slices(
    texts: pa.Array, block_bytes: int = _BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``block_bytes`` to limit task memory. Texts are never split."""
    return slice_by_weight(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, block_bytes
    )


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = _BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks by applying :func:`iter_text_slices` to their ``text`` column."""
    return (
        batch[block]
        for batch in batches
        for block in iter_text_slices(batch["text"], block_bytes)
    )


def apply_text_udf(
    text_col: str,
    result_ddl: str,
    batch_fn: TextBatchFn,
    block_bytes: int = _BLOCK_BYTES,
) -> Column:
    """Apply ``batch_fn`` to blocks of texts, returning a struct column with schema ``result_ddl``.

    Only the text column is sent to Python, and no shuffle is required.
    """
    schema = StructType.fromDDL(result_ddl)
    fields = list(to_arrow_schema(schema))

    def process_block(texts: pa.Array) -> pa.Array:
        outputs = zip(batch_fn(texts), fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in outputs]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(schema)
    def process_batch(texts: pa.Array) -> pa.Array:
        blocks = iter_text_slices(texts, block_bytes)
        return pa.concat_arrays([process_block(texts[block]) for block in blocks])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its output.
    return process_batch.asNondeterministic()(sanitize_text(text_col))


def with_text_udf_columns(
    df: DataFrame,
    text_col: str,
    result_ddl: str,
    batch_fn: TextBatchFn,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add each field returned by :func:`apply_text_udf` as a top-level column."""
    result_col = apply_text_udf(text_col, result_ddl, batch_fn, block_bytes).alias(
        "results"
    )
    packed = df.select(pack_row(df, *StructType.fromDDL(result_ddl).names), result_col)
    return packed.select("row.*", "results.*")


def sample_by_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest 64-bit hash, regardless of partitioning."""
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(hash_col / 2.0**64 + 0.5 <= fraction).orderBy(hash_col).limit(max_rows)
    )
