"""Reports on the trips that cleaning rejects, by stage and reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from kerbline.operators.enrichment import with_context
from kerbline.operators.features import (
    ENRICHED_COLUMNS,
    LABEL_COL,
    completeness_rules,
    add_rejection_reason,
)
from kerbline.operators.profiling import missing_counts
from kerbline.plans.inputs import read_trip_inputs
from kerbline.storage import resolve_output_folder

# Maps each cleaning stage after "raw" and "complete" to its rejection reason.
_VALUE_STAGES = {
    "fare": "negative_fare",
    "outliers": "duration_outlier",
    "duration": "negative_duration",
    "surcharge": "negative_surcharge",
}


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the remaining rows, dropped rows and duration statistics for each cleaning stage.

    All six stages are aggregated in one pass, after the pass that computes the outlier bounds.
    """
    reasons_by_stage = {"raw": [], "complete": list(completeness_rules())}
    reasons_by_stage |= {stage: [reason] for stage, reason in _VALUE_STAGES.items()}
    stage_metrics, cumulative_reasons = [], []
    for step, (stage, reasons) in enumerate(reasons_by_stage.items(), 1):
        cumulative_reasons += reasons
        is_retained = col("reason").isNull() | ~col("reason").isin(cumulative_reasons)
        duration = when(is_retained, col(LABEL_COL))
        stage_metrics.append(
            struct(
                lit(step).alias("step"),
                lit(stage).alias("stage"),
                count_if(is_retained).alias("rows_left"),
                count_if(col("reason").isin(reasons)).alias("rows_dropped"),
                avg(duration).alias("mean_duration_h"),
                stddev_samp(duration).alias("stddev_duration_h"),
            )
        )
    flagged_trips = add_rejection_reason(*read_trip_inputs(spark, data_dir))
    return flagged_trips.agg(array(*stage_metrics).alias("stages")).select(
        inline("stages")
    )


def quarantine_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw trips partitioned by cleaning outcome, and return the rejected ones.

    The partitions are ``judged_trips/outcome=rejected`` and ``judged_trips/outcome=accepted``,
    where ``reason`` is null. Writing both in one pass avoids a shuffle join on the rejected ids.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/judged_trips"
    trips, zones, weather = read_trip_inputs(spark, data_dir)
    outcome = (
        when(col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome")
    )
    flagged_trips = add_rejection_reason(trips, zones, weather).select(
        *trips.columns, "reason", outcome
    )
    flagged_trips.write.parquet(path, mode="overwrite", partitionBy="outcome")
    rejected = (
        spark.read.schema(flagged_trips.schema)
        .parquet(path)
        .filter("outcome = 'rejected'")
    )
    return rejected.select("trip_id", "file_month", "reason")


def missing_after_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each enriched column, count the trips missing it and the trips missing only it."""
    return missing_counts(
        with_context(*read_trip_inputs(spark, data_dir)), ENRICHED_COLUMNS
    )
