"""Data profiling counts and statistics, each computed in a single pass over the table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count_if,
    covar_samp,
    desc,
    expr,
    inline,
    lit,
    split,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from kerbline.functions.clock import format_month, seconds_between
from kerbline.functions.numbers import finite_or_null, nan_to_null
from kerbline.functions.text import format_amount, format_route
from kerbline.operators.cleaning import drop_incomplete
from kerbline.operators.ordering import top_n_ranked

ROUTE = ("pickup_zone_id", "dropoff_zone_id")
TOP_ROUTES = 10

_PROFILE_CHECKS = (
    "negative_fare",
    "negative_duration",
    "missing_extra",
    "negative_extra",
)


def trip_checks() -> dict[str, Column]:
    """Return named conditions that flag invalid, missing and out-of-month values in raw trips."""
    return {
        "negative_fare": col("fare_amount") < 0,
        "negative_extra": col("extra") < 0,
        "missing_extra": col("extra").isNull(),
        "negative_surcharge": col("congestion_surcharge") < 0,
        "missing_surcharge": col("congestion_surcharge").isNull(),
        "negative_duration": col("dropoff_ts") < col("pickup_ts"),
        "zero_duration": col("dropoff_ts") == col("pickup_ts"),
        "outside_month": format_month("pickup_ts") != col("file_month"),
    }


def failed_check_counts(**checks: str) -> list[Column]:
    """Return aggregates counting the trips that fail each check, given as ``alias="check_name"``."""
    conditions = trip_checks()
    return [count_if(conditions[check]).alias(name) for name, check in checks.items()]


def count_routes(trips: DataFrame, *group_by: str) -> DataFrame:
    """Count ``trips`` per ``group_by`` group and ordered pair of non-null zone ids."""
    return (
        drop_incomplete(trips, ROUTE)
        .groupBy(*group_by, *ROUTE)
        .agg(F.count("*").alias("trips"))
    )


def busiest_route_order() -> list[Column]:
    """Return the sort order for route counts: trip count descending, then zone ids ascending."""
    return [desc("trips"), *map(asc, ROUTE)]


def busiest_routes(route_counts: DataFrame, count: int = TOP_ROUTES) -> DataFrame:
    """Return the top ``count`` routes by trip count, with their ``rank`` and ``route`` label."""
    ranked = top_n_ranked(route_counts, busiest_route_order(), count)
    return ranked.select("rank", *ROUTE, format_route(*ROUTE).alias("route"), "trips")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` per ``column_name``."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    return drop_incomplete(unpivoted, ["value"]).groupBy("column_name", "value").count()


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls per ``column_name`` as ``missing_rows`` and ``only_missing_rows``.

    ``only_missing_rows`` counts rows where no other of ``columns`` is null. Few distinct null
    patterns occur, so rows are first grouped by a null bitmask with one bit per column.
    """
    bits = {name: 1 << index for index, name in enumerate(columns)}
    null_mask = expr(
        " + ".join(f"if(`{name}` IS NULL, {bit}L, 0L)" for name, bit in bits.items())
    )
    agg_exprs = (
        f"struct(sum(if(gaps & {bit} > 0, count, 0)) AS missing_rows,"
        f" sum(if(gaps = {bit}, count, 0)) AS only_missing_rows) AS `{name}`"
        for name, bit in bits.items()
    )
    totals = df.groupBy(null_mask.alias("gaps")).count().selectExpr(*agg_exprs)
    return (
        totals.unpivot([], None, "column_name", "of")
        .select("column_name", "of.*")
        .fillna(0)
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the ``data_type``, ``row_count`` and ``missing_rows`` for each ``column_name``."""
    agg_exprs = (
        f"struct('{dtype}' AS data_type, count(*) AS row_count,"
        f" count(*) - count(`{name}`) AS missing_rows) AS `{name}`"
        for name, dtype in df.dtypes
    )
    unpivoted = df.selectExpr(*agg_exprs).unpivot([], None, "column_name", "of")
    return unpivoted.select("column_name", "of.*")


def build_metrics_table(
    df: DataFrame, sections: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Evaluate named aggregates in one pass and return ``section``, ``item``, ``value`` rows."""
    agg_exprs = (
        metric.alias(f"{section}/{item}")
        for section, items in sections.items()
        for item, metric in items.items()
    )
    name_parts = split("name", "/", 2)
    return (
        df.agg(*agg_exprs)
        .unpivot([], None, "name", "value")
        .select(
            name_parts[0].alias("section"),
            name_parts[1].alias("item"),
            col("value").cast("double"),
        )
    )


def profile(trips: DataFrame) -> DataFrame:
    """Report shape, null counts, failed checks, duration stats, surcharge values and top routes."""
    row_count = F.count("*")
    checks = trip_checks()
    failure_counts = {name: count_if(checks[name]) for name in _PROFILE_CHECKS}
    metrics = build_metrics_table(
        trips.withColumn("_seconds", seconds_between("pickup_ts", "dropoff_ts")),
        {
            "shape": {"rows": row_count, "columns": lit(len(trips.columns))},
            "missing": {name: row_count - F.count(name) for name in trips.columns},
            "check_true": failure_counts,
            "check_false": {
                name: row_count - count for name, count in failure_counts.items()
            },
            "duration": {
                "mean_s": avg("_seconds"),
                "stddev_s": stddev_samp("_seconds"),
            },
        },
    )
    surcharge_counts = (
        value_counts(trips, ["congestion_surcharge"])
        .groupBy(
            col("column_name").alias("section"), format_amount("value").alias("item")
        )
        .agg(F.sum("count").cast("double").alias("value"))
    )
    top_routes = busiest_routes(count_routes(trips)).select(
        lit("top_route").alias("section"),
        col("route").alias("item"),
        col("trips").cast("double").alias("value"),
    )
    return metrics.unionByName(surcharge_counts).unionByName(top_routes)


def column_statistics(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Return the mean, sample stddev, min, max and correlation with ``label_col`` per column."""

    def build_stats(name: str) -> Column:
        value = col(name).cast("double")
        paired_label = when(value.isNotNull(), col(label_col))
        both_vary = (F.min(value) < F.max(value)) & (
            F.min(paired_label) < F.max(paired_label)
        )
        # Computed manually because corr() fails on a constant column in ANSI mode.
        correlation = try_divide(
            covar_samp(value, label_col), stddev_samp(value) * stddev_samp(paired_label)
        )
        return struct(
            lit(name).alias("column_name"),
            nan_to_null(avg(value)).alias("mean"),
            finite_or_null(stddev_samp(value)).alias("stddev"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            when(both_vary, finite_or_null(correlation)).alias("label_correlation"),
        )

    return df.agg(array(*map(build_stats, columns)).alias("figures")).select(
        inline("figures")
    )
