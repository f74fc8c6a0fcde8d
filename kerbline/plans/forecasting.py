"""Out-of-time evaluation: train on earlier monthly batches and score the latest, as in production."""

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_samp, when

from kerbline.learning.boosting import (
    PREDICTION_COL,
    QUICK_PARAMS,
    BoostingParams,
    TrainingSet,
    predict,
)
from kerbline.learning.evaluation import error, mae, rmse, with_errors
from kerbline.learning.runs import filter_split
from kerbline.operators.features import (
    FULL_FEATURES,
    LABEL_COL,
    PRE_TRIP_FEATURES,
    pickup_hour_of_day,
)
from kerbline.operators.profiling import ROUTE
from kerbline.plans.inputs import split_by_delivery
from kerbline.sources.tables import read_table
from kerbline.storage import (
    materialize,
    resolve_output_folder,
    save,
    create_small_dataframe,
)

# The payment_type code for a disputed fare.
DISPUTED_PAYMENT_TYPE = 4


def _train_and_predict(
    split_df: DataFrame, out_dir: str | None, params: BoostingParams
) -> DataFrame:
    split_df, out_dir = materialize(split_df), resolve_output_folder(
        split_df.sparkSession, out_dir
    )
    model = TrainingSet(filter_split(split_df, "train"), FULL_FEATURES).fit(params)
    model.write().overwrite().save(f"{out_dir}/model")
    scored_df = predict(
        PipelineModel.load(f"{out_dir}/model"), filter_split(split_df, "test")
    )
    hour_col = pickup_hour_of_day().alias("hour_of_day")
    predictions = scored_df.select(
        "trip_id", "pickup_borough", hour_col, LABEL_COL, PREDICTION_COL
    )
    return save(with_errors(predictions), f"{out_dir}/predictions")


def _read_predictions(
    spark: SparkSession, scored_dir: str | None, get_split_df: Callable[[], DataFrame]
) -> DataFrame:
    if scored_dir is None:
        return _train_and_predict(get_split_df(), None, QUICK_PARAMS)
    return spark.read.parquet(f"{scored_dir}/predictions")


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: BoostingParams = QUICK_PARAMS,
) -> DataFrame:
    """Train on earlier monthly batches, save and reload the ``model``, and write ``predictions``.

    The saved model includes the feature order and borough encoding, so scoring needs no other
    artifacts.
    """
    predictions = _train_and_predict(
        split_by_delivery(spark, data_dir), out_dir, params
    )
    return predictions.select("trip_id", LABEL_COL, PREDICTION_COL, "abs_error_h")


def prediction_lookup(
    spark: SparkSession,
    data_dir: str,
    scored_dir: str | None = None,
    trip_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Look up the stored predictions for ``trip_ids``, defaulting to all disputed trips.

    ``status`` is ``scored``, or the reason there is no prediction: ``rejected`` by cleaning,
    ``trained_on``, or ``unknown`` if the ID does not exist. ``scored_dir`` is the output directory
    of :func:`score_with_saved_model`; if omitted, that job runs first.
    """
    if trip_ids is None:
        is_requested = col("payment_type") == DISPUTED_PAYMENT_TYPE
        extra_cols = ["payment_type"]
    else:
        is_requested = col("trip_id").isin(list(trip_ids))
        extra_cols = []
    requested_df = read_table(spark, data_dir, "trips", extra_cols).filter(is_requested)
    requested_df = requested_df.select("trip_id", lit(True).alias("is_known"))
    if trip_ids is not None:
        ids_df = create_small_dataframe(
            spark, ({"trip_id": trip_id} for trip_id in set(trip_ids)), "trip_id bigint"
        )
        requested_df = ids_df.join(requested_df, "trip_id", "left")
    cleaned_df = split_by_delivery(spark, data_dir, extra_cols)
    predictions = _read_predictions(spark, scored_dir, lambda: cleaned_df).select(
        "trip_id", PREDICTION_COL
    )
    status = (
        when(col("split") == "test", "scored")
        .when(col("split") == "train", "trained_on")
        .when(col("is_known"), "rejected")
        .otherwise("unknown")
    )
    # With a shuffle hash join, each task holds only its partition of the requested trips.
    # A sort-merge join would sort all predictions.
    with_split_df = requested_df.join(
        cleaned_df.filter(is_requested).hint("shuffle_hash"), "trip_id", "left"
    )
    result_df = with_split_df.hint("shuffle_hash").join(predictions, "trip_id", "left")
    return result_df.select(
        "trip_id", status.alias("status"), LABEL_COL, PREDICTION_COL
    )


def error_breakdown(
    spark: SparkSession, data_dir: str, scored_dir: str | None = None
) -> DataFrame:
    """Compute bias, MAE and RMSE on the latest monthly batch by pickup borough and hour.

    ``scored_dir`` is the output directory of :func:`score_with_saved_model`; if omitted, that job
    runs first.
    """
    predictions = _read_predictions(
        spark, scored_dir, lambda: split_by_delivery(spark, data_dir)
    )
    return predictions.groupBy("pickup_borough", "hour_of_day").agg(
        count("*").alias("trips"),
        avg(LABEL_COL).alias("mean_duration_h"),
        avg(error()).alias("bias_h"),
        mae().alias("mae_h"),
        rmse().alias("rmse_h"),
    )


def train_pre_trip_model(
    spark: SparkSession, data_dir: str, params: BoostingParams = QUICK_PARAMS
) -> DataFrame:
    """Train on only the features available at pickup time and score the latest monthly batch."""
    columns = ("trip_id", "split", LABEL_COL, *PRE_TRIP_FEATURES)
    split_df = materialize(split_by_delivery(spark, data_dir).select(*columns))
    model = TrainingSet(filter_split(split_df, "train"), PRE_TRIP_FEATURES).fit(params)
    return predict(model, filter_split(split_df, "test")).select(
        "trip_id", LABEL_COL, PREDICTION_COL
    )


def route_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts each route's mean duration in the training split.

    Unseen routes fall back to the global mean. The error of always predicting the global mean is
    also reported.
    """
    split_df = split_by_delivery(spark, data_dir)
    train_by_route = filter_split(split_df, "train").groupBy(*ROUTE)
    route_totals = materialize(
        train_by_route.agg(
            F.sum(LABEL_COL).alias("hours"), count("*").alias("past_trips")
        )
    )
    global_mean = lit(
        route_totals.agg(F.sum("hours") / F.sum("past_trips")).first()[0]
    ).cast("double")
    predictions = split_df.join(route_totals, list(ROUTE), "left").withColumn(
        PREDICTION_COL, coalesce(col("hours") / col("past_trips"), global_mean)
    )
    return predictions.groupBy("split").agg(
        count("*").alias("trips"),
        avg(LABEL_COL).alias("label_mean_h"),
        stddev_samp(LABEL_COL).alias("label_stddev_h"),
        rmse().alias("rmse_h"),
        mae().alias("mae_h"),
        rmse(global_mean).alias("mean_only_rmse_h"),
        mae(global_mean).alias("mean_only_mae_h"),
    )
