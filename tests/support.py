"""Test helpers for building small tables, running SQL on them and comparing results."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline.sources.schemas import TABLES, conform_to_schema


def make_arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; missing columns are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(TABLES[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, records: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame for the named input table, as its reader would return it."""
    df = spark.createDataFrame(
        make_arrow_table(table_name, records), TABLES[table_name]
    )
    return conform_to_schema(df, TABLES[table_name], table_name)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            # Load via Arrow: on a direct scan, Parquet statistics can make DuckDB assume there are no NaNs.
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return conn.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error does not affect the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_rows_equal(table: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the table has exactly the expected rows, in any order and within float tolerance."""
    actual_rows = sorted(collect_rows(table), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_tables_equal(actual_df: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual = actual_df.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    actual_schema, expected_schema = (
        [(c.name, str(c.type)) for c in table.schema] for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"found the columns {actual_schema}, wanted {expected_schema}"
    assert_rows_equal(actual, collect_rows(expected))


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]
