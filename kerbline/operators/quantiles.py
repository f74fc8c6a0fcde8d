"""Exact quantiles per group, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, try_divide, when

from kerbline.operators.ordering import ROWS_PER_TASK, add_running_total
from kerbline.storage import materialize


def summarize_groups(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    means: Mapping[str, str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each group's row count (``rows``), exact quantiles of ``column``, and means.

    ``quantiles`` maps output names to probabilities, and ``means`` maps output names to the columns
    to average. Quantile p of n sorted values is at position ``p * (n - 1)``, linearly interpolated
    between adjacent values. Rows where ``column`` is null are excluded.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This function
    instead counts each distinct value, then locates the positions with a distributed running total.
    """
    means = means or {}
    value_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*group_by, col(column).alias("value"))
        .agg(
            count("*").alias("copies"),
            *(
                F.sum(source_col).alias(f"{name}_sum")
                for name, source_col in means.items()
            ),
            *(
                count(source_col).alias(f"{name}_count")
                for name, source_col in means.items()
            ),
        )
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("running") > position, col("value")))

    def quantile(probability: float) -> Column:
        position = (col("total") - 1) * float(probability)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        interpolated = lower + (upper - lower) * F.max(position - floor(position))
        return when(lower == upper, lower).otherwise(interpolated)

    cumulative_counts = add_running_total(
        materialize(value_counts), "copies", group_by, ["value"], rows_per_task
    )
    return cumulative_counts.groupBy(*group_by).agg(
        F.sum("copies").alias("rows"),
        *(
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in means
        ),
        *(quantile(probability).alias(name) for name, probability in quantiles.items()),
    )
