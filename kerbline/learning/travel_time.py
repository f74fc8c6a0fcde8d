"""A smooth travel time model that uses only distance and time of day.

It regresses log duration on log distance and daily Fourier terms. Unlike a tree model, it
extrapolates to routes shorter or longer than any past trip, never predicts a negative duration,
and is fitted in one pass. The log transform also limits the influence of outlier meter readings.
"""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    exp,
    floor,
    lit,
    log,
    sin,
    when,
)

from kerbline.errors import InputError
from kerbline.learning.boosting import PREDICTION_COL, FEATURES_COL
from kerbline.operators.features import LABEL_COL
from kerbline.storage import materialize

_MINUTES_PER_DAY = 24 * 60
_DAILY_HARMONICS = 4
# Width on the log scale: distances within a bucket differ by up to about 20%.
_DISTANCE_BUCKET_WIDTH = 0.2
# Keeps the normal equations solvable when all trips start at the same minute.
_RIDGE_PENALTY = 1e-6


def _log_distance() -> Column:
    # Some meters report the distance with the wrong sign.
    return coalesce(log(F.abs("distance_mi")), lit(0.0))


def _assemble_features(df: DataFrame) -> DataFrame:
    fourier_terms = {}
    for harmonic in range(1, _DAILY_HARMONICS + 1):
        angle = col("minutes_after_midnight") * (
            2 * math.pi * harmonic / _MINUTES_PER_DAY
        )
        fourier_terms |= {f"sin_{harmonic}": sin(angle), f"cos_{harmonic}": cos(angle)}
    assembler = VectorAssembler(
        inputCols=["log_distance", *fourier_terms], outputCol=FEATURES_COL
    )
    return assembler.transform(df.withColumns(fourier_terms))


def fit_travel_time(features: DataFrame) -> LinearRegressionModel:
    """Fit the model to cleaned trips, pre-aggregated by pickup minute and distance bucket."""
    minute = col("pickup_minutes_after_midnight").alias("minutes_after_midnight")
    aggregated = materialize(
        features.filter(col(LABEL_COL) > 0)
        .groupBy(minute, floor(_log_distance() / _DISTANCE_BUCKET_WIDTH).alias("band"))
        .agg(
            count("*").alias("trips"),
            avg(_log_distance()).alias("log_distance"),
            avg(log(LABEL_COL)).alias("log_hours"),
        )
    )
    if aggregated.isEmpty():
        raise InputError("there are no trips to learn travel times from")
    regression = LinearRegression(
        featuresCol=FEATURES_COL,
        labelCol="log_hours",
        weightCol="trips",
        regParam=_RIDGE_PENALTY,
    )
    return regression.fit(_assemble_features(aggregated))


def estimate_travel_time(model: LinearRegressionModel, routes: DataFrame) -> DataFrame:
    """Add ``predicted_h``, estimated from ``distance_mi`` and ``minutes_after_midnight``."""
    scored = model.transform(
        _assemble_features(routes.withColumn("log_distance", _log_distance()))
    )
    hours = when(col("distance_mi") > 0, exp(model.getPredictionCol())).otherwise(0.0)
    return scored.select(*routes.columns, hours.alias(PREDICTION_COL))
