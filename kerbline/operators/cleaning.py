"""Row filters. A comparison that evaluates to null never drops a row."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, stddev_samp, when

from kerbline.functions.clock import hour_of_day, round_to_hour
from kerbline.functions.numbers import finite_or_null

OUTLIER_SIGMAS = 3.0


def is_complete(columns: Iterable[str]) -> Column:
    """Return a condition that is true when all ``columns`` are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def drop_incomplete(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default).

    Unlike with ``dropna``, Spark can push this filter below joins and convert outer joins to inner.
    """
    return rows.filter(is_complete(rows.columns if columns is None else columns))


def drop_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true, keeping those where it is false or null."""
    return rows.filter(~condition.eqNullSafe(True))


def drop_by_id(rows: DataFrame, rejected: DataFrame, key: str = "trip_id") -> DataFrame:
    """Drop rows whose ``key`` appears in ``rejected``."""
    return rows.join(rejected.select(key), key, "left_anti")


def mean_stddev_aggs(column: str) -> list[Column]:
    """Return aggregates for ``mean`` and sample ``stddev``; ``stddev`` is null for a constant column.

    Merging partial aggregates can give a constant column a tiny nonzero standard deviation, which
    produces false outliers. Constant columns are therefore detected by comparing min and max.
    """
    has_variance = F.min(column) < F.max(column)
    stddev = when(has_variance, finite_or_null(stddev_samp(column)))
    return [avg(column).alias("mean"), stddev.alias("stddev")]


def exceeds_sigma_threshold(
    column: str, mean: Column, stddev: Column, sigmas: float = OUTLIER_SIGMAS
) -> Column:
    """Return whether ``column`` is strictly more than ``sigmas`` standard deviations from the mean."""
    return ~col(column).between(mean - sigmas * stddev, mean + sigmas * stddev)


def build_outlier_condition(
    rows: DataFrame, column: str, sigmas: float = OUTLIER_SIGMAS
) -> Column:
    """Eagerly compute the mean and stddev of ``column`` and return its outlier condition."""
    mean, stddev = (
        lit(stat).cast("double") for stat in rows.agg(*mean_stddev_aggs(column)).first()
    )
    return exceeds_sigma_threshold(column, mean, stddev, sigmas)


def without_hour_wraparound(trips: DataFrame) -> DataFrame:
    """Add rounded ``pickup_hour`` and ``dropoff_hour``; drop trips whose pickup hour is greater.

    Dates are ignored, so valid trips that cross midnight are dropped too. For that reason the
    feature jobs do not apply this filter.
    """
    trips_with_hours = trips.withColumns(
        {
            "pickup_hour": hour_of_day(round_to_hour("pickup_ts")),
            "dropoff_hour": hour_of_day(round_to_hour("dropoff_ts")),
        }
    )
    return drop_where(trips_with_hours, col("pickup_hour") > col("dropoff_hour"))
