"""Tests for the model training jobs, evaluated by their error on held-out trips."""

import json
import shutil
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from kerbline.learning.boosting import BASIC_PARAMS, FULL_PARAMS
from kerbline.operators.features import FULL_FEATURES, WEATHER_FEATURES
from kerbline.plans import experiments, forecasting, stages
from kerbline.plans.inputs_sql import TRIP_CTES
from kerbline.plans.preparation_sql import BASIC_FEATURES
from kerbline.plans.weather_sql import CITY_WEATHER
from tests.support import assert_rows_equal, get_final_plan, collect_rows, run_sql

# The presets take minutes even on tiny inputs, so use fewer rounds with a higher learning rate.
FAST_FULL_SETTINGS = replace(FULL_PARAMS, rounds=10, learning_rate=0.5)
FAST_BASIC_SETTINGS = replace(BASIC_PARAMS, rounds=4, learning_rate=0.3)


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def compute_relative_mae(train, test):
    """Return the model's MAE divided by that of a baseline that predicts the training mean."""
    baseline_mae = (test.duration_h - train.duration_h.mean()).abs().mean()
    return (test.duration_h - test.predicted_h).abs().mean() / baseline_mae


@pytest.fixture(scope="module")
def cleaned(data_dir):
    return run_sql(data_dir, f"WITH {TRIP_CTES} FROM cleaned").to_pandas()


@pytest.fixture(scope="module")
def scored(spark, data_dir, tmp_path_factory):
    """Score the latest monthly batch and return the output directory and predictions."""
    out_dir = str(tmp_path_factory.mktemp("scored"))
    return (
        out_dir,
        forecasting.score_with_saved_model(spark, data_dir, out_dir).toPandas(),
    )


def test_preset_hyperparameters():
    assert (
        BASIC_PARAMS.rounds,
        BASIC_PARAMS.learning_rate,
        BASIC_PARAMS.max_depth,
    ) == (500, 0.01, 3)
    assert (FULL_PARAMS.rounds, FULL_PARAMS.learning_rate, FULL_PARAMS.max_depth) == (
        700,
        0.02,
        4,
    )
    assert {
        (p.min_leaf_rows, p.patience, p.monitor) for p in (BASIC_PARAMS, FULL_PARAMS)
    } == {(8, 50, "train")}


def test_saved_model_scores_latest_batch(cleaned, scored):
    _, predictions = scored
    is_latest = cleaned.file_month == "2025-03"
    assert sorted(predictions.trip_id) == sorted(cleaned[is_latest].trip_id)
    assert compute_relative_mae(cleaned[~is_latest], predictions) < 1 / 3


def test_lookup_status_explains_missing_predictions(spark, data_dir, cleaned, scored):
    scored_dir, predictions = scored
    duration_by_id = cleaned.set_index("trip_id").duration_h.to_dict()
    prediction_by_id = predictions.set_index("trip_id").predicted_h.to_dict()
    status_by_id = dict.fromkeys(duration_by_id, "trained_on") | dict.fromkeys(
        prediction_by_id, "scored"
    )
    disputed = collect_rows(
        run_sql(data_dir, "SELECT trip_id FROM trips WHERE payment_type = 4")
    )
    assert_rows_equal(
        forecasting.prediction_lookup(spark, data_dir, scored_dir),
        (
            (
                n,
                status_by_id.get(n, "rejected"),
                duration_by_id.get(n),
                prediction_by_id.get(n),
            )
            for (n,) in disputed
        ),
    )
    lookup_df = forecasting.prediction_lookup(
        spark, data_dir, scored_dir, [min(prediction_by_id), -42, -42]
    )
    assert_rows_equal(
        lookup_df.select("trip_id", "status"),
        [(min(prediction_by_id), "scored"), (-42, "unknown")],
    )


def test_lookup_uses_requested_trips_as_hash_join_build_side(
    spark, data_dir, scored, configure
):
    scored_dir, _ = scored
    expected = collect_rows(forecasting.prediction_lookup(spark, data_dir, scored_dir))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = forecasting.prediction_lookup(spark, data_dir, scored_dir)
    trip_id_joins = [
        line
        for line in get_final_plan(lookup_df).splitlines()
        if "Join [trip_id" in line
    ]
    predictions_join, cleaned_join = trip_id_joins
    assert "ShuffledHashJoin" in predictions_join and "BuildLeft" in predictions_join
    assert "ShuffledHashJoin" in cleaned_join
    assert_rows_equal(lookup_df, expected)


def test_error_breakdown_groups_by_borough_and_hour(spark, data_dir, cleaned, scored):
    scored_dir, predictions = scored
    scored_trips = cleaned.merge(predictions[["trip_id", "predicted_h"]])
    expected = []
    for (borough, hour), group in scored_trips.groupby(
        ["pickup_borough", scored_trips.pickup_ts.dt.hour]
    ):
        errors = group.duration_h - group.predicted_h
        metrics = group.duration_h.mean(), errors.mean(), errors.abs().mean()
        expected.append(
            (borough, int(hour), len(group), *metrics, root_mean_square(errors))
        )
    assert_rows_equal(
        forecasting.error_breakdown(spark, data_dir, scored_dir), expected
    )


def test_pre_trip_model_outperforms_mean_baseline(spark, data_dir, cleaned):
    predictions = forecasting.train_pre_trip_model(spark, data_dir).toPandas()
    assert (
        compute_relative_mae(cleaned[cleaned.file_month < "2025-03"], predictions)
        < 0.65
    )


def test_trip_features_have_higher_importance_than_weather_features(spark, data_dir):
    ranked = (
        experiments.feature_importance(spark, data_dir).toPandas().set_index("feature")
    )
    importances = ranked.importance
    assert importances.is_monotonic_decreasing and importances.sum() == pytest.approx(1)
    assert list(ranked["rank"]) == list(range(1, 26)) and ranked.leaks_label.sum() == 5
    trip_importance = importances[["distance_mi", "avg_speed", "fare_amount"]].sum()
    assert trip_importance > importances[list(WEATHER_FEATURES)].sum()
