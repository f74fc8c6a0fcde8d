"""Jobs that estimate street speeds from logged trip traces and backtest them on later trips."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from kerbline.learning.passages import (
    EDGE_KEYS,
    aggregate_traversals,
    extract_traversals,
    predict_traversal_hours,
)
from kerbline.learning.street_speeds import CONTEXT_KEYS
from kerbline.operators.ordering import add_row_numbers
from kerbline.operators.skew import count_per_key, salted_join
from kerbline.routing.network import street_segments
from kerbline.sources.tables import read_tables
from kerbline.storage import (
    materialize,
    materialize_with_metric,
    resolve_output_folder,
    save,
)

log = logging.getLogger(__name__)


def _read_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    traces, weather, nodes, edges = read_tables(
        spark, data_dir, "trip_traces", "weather", "road_nodes", "road_edges"
    )
    return materialize(
        extract_traversals(traces, street_segments(nodes, edges), weather)
    )


def learn_street_speeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the measured driving speed per street segment, hour and weather as ``street_speeds``.

    ``speed_kmh`` is total distance over total time for the traversals counted in ``passages``.
    Traversals whose time per metre is an outlier, such as those with long stops, are excluded.
    """
    speed = (col("km") / col("hours")).alias("speed_kmh")
    totals = aggregate_traversals(_read_passages(spark, data_dir))
    speeds = totals.select("area", *EDGE_KEYS, *CONTEXT_KEYS, "passages", speed)
    return save(speeds, f"{resolve_output_folder(spark, out_dir)}/street_speeds")


def backtest_street_speeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_percent: int = 80,
) -> DataFrame:
    """Fit street speeds on the earlier traces, and predict the driving time of each later trace.

    ``predicted_h`` uses each segment's speed for the hour and weather where available, and the
    ``length_only_h`` baseline uses one global speed. The predictions are saved as ``backtest`` and
    the RMSE of both as ``backtest_errors``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    traversals = _read_passages(spark, data_dir)
    traces = count_per_key(traversals, ["trace_id"], F.min("entered_at").alias("start"))
    traces, n_traces = materialize_with_metric(traces, count("*"))
    is_train = col("number") < n_traces * train_percent // 100
    numbered_traces = add_row_numbers(traces, ["start", "trace_id"], "number").select(
        "trace_id", "number"
    )
    numbered_traversals = salted_join(
        traversals, numbered_traces, ["trace_id"], ["entered_at"], counts=traces
    )
    numbered_traversals = materialize(numbered_traversals, replaces=traversals)
    train_totals = aggregate_traversals(numbered_traversals.filter(is_train))
    prediction_cols = ("predicted_h", "length_only_h")
    test_by_trace = predict_traversal_hours(
        numbered_traversals.filter(~is_train), train_totals
    ).groupBy("trace_id")
    trace_totals = test_by_trace.agg(
        count("*").alias("passages"),
        F.sum("length_m").alias("length_m"),
        F.sum("hours").alias("actual_h"),
        *(F.sum(name).alias(name) for name in prediction_cols),
    )
    results = save(trace_totals, f"{out_dir}/backtest")
    squared_errors = {
        name: F.pow(col(name) - col("actual_h"), 2) for name in prediction_cols
    }
    rmse = results.agg(
        *(sqrt(avg(s)).alias(f"rmse_{name}") for name, s in squared_errors.items())
    )
    log.info("held-out errors: %s", save(rmse, f"{out_dir}/backtest_errors").first())
    return results
