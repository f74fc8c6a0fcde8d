"""Line-level deduplication of text repeated across documents, e.g. menus, notices and licences."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from kerbline.llm.frames import quoted_col, sanitize_text
from kerbline.operators.skew import count_per_key, salted_join
from kerbline.storage import materialize

# Use two 64-bit hashes, since a single one would have collisions at a trillion distinct lines.
_LINE_HASH_COLUMNS = ("high", "low")
_OUTPUT_COLUMNS = ("kept_text", "n_lines", "n_dropped")


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 3,
    min_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines, adding ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped``.

    Texts are split on line feeds. The deduplication key is the line with ASCII whitespace trimmed
    and A-Z lowercased. If a key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` documents, its lines are dropped from all of them except the one with the largest
    id. Other lines are kept unchanged and in order.

    A null or empty text counts as one empty line and has an empty ``kept_text``. Rows that share an
    id count as one document, and all of them are returned. Rows with a null id do not count towards
    ``min_docs``, but their repeated lines are still dropped.
    """
    text = sanitize_text("text")
    lines = split(text, "\n")
    input_cols = [name for name in docs.columns if name.lower() not in _OUTPUT_COLUMNS]
    # Alias the columns instead of packing them into a struct, so that the text is shuffled only
    # once and unused columns are pruned before the shuffle.
    aliases = {
        name: f"other_{i}" for i, name in enumerate(input_cols) if name != text_col
    }
    aliased_df = docs.select(
        *(quoted_col(name).alias(safe_name) for name, safe_name in aliases.items()),
        quoted_col(id_col).alias("id"),
        xxhash64(quoted_col(text_col)).alias("variant"),
        quoted_col(text_col).alias("text"),
    )
    line_hashes_df = materialize(
        aliased_df.select("id", "variant", posexplode(lines).alias("position", "line"))
        .withColumn("line", btrim("line", lit(whitespace)))
        .filter(length("line") >= min_chars)
        .withColumn("line", _ascii_lower(col("line")))
        .withColumns(
            {
                hash_col: xxhash64(lit(hash_col), "line")
                for hash_col in _LINE_HASH_COLUMNS
            }
        )
        .drop("line")
    )
    dropped_positions_df = materialize(
        _find_dropped_positions(line_hashes_df, min_docs)
    )
    join_condition = col("id").eqNullSafe(col("of_id")) & (
        col("variant") == col("of_variant")
    )
    # Bind the lines to a lambda argument so the text is split once, even in a pushed-down filter.
    deduped_text = get(transform(array("lines"), _join_kept_lines), 0)
    is_unchanged = col("positions").isNull()
    return (
        aliased_df.join(dropped_positions_df, join_condition, "left")
        .withColumn("lines", lines)
        .select(
            *(col(aliases.get(name, "text")).alias(name) for name in input_cols),
            when(is_unchanged, text).otherwise(deduped_text).alias("kept_text"),
            size("lines").cast("long").alias("n_lines"),
            when(is_unchanged, 0)
            .otherwise(size("positions"))
            .cast("long")
            .alias("n_dropped"),
        )
    )


def _join_kept_lines(lines: Column) -> Column:
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), "positions")
    return array_join(
        transform(kept_positions, lambda position: get(lines, position)), "\n"
    )


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only.

    ``lower`` is much faster but also changes non-ASCII letters, so it is used only on ASCII lines.
    """
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )


def _find_dropped_positions(line_hashes_df: DataFrame, min_docs: int) -> DataFrame:
    """Return the ``positions`` of the lines to drop, for each row that has any."""
    agg_exprs = count_distinct("id").alias("n_docs"), F.max("id").alias("keeper")
    repeated_df = materialize(
        count_per_key(line_hashes_df, _LINE_HASH_COLUMNS, *agg_exprs).filter(
            col("n_docs") >= min_docs
        )
    )
    return (
        salted_join(
            line_hashes_df,
            repeated_df,
            _LINE_HASH_COLUMNS,
            ["id", "position"],
            counts=repeated_df,
        )
        .filter(~col("id").eqNullSafe(col("keeper")))
        .groupBy(col("id").alias("of_id"), col("variant").alias("of_variant"))
        .agg(collect_set("position").alias("positions"))
    )
