import math
from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, sin

from kerbline.errors import InputError
from kerbline.learning import boosting
from kerbline.learning.boosting import (
    BoostingParams,
    TrainingSet,
    fit_encoder,
    predict,
    iter_until_early_stop,
)
from kerbline.learning.runs import compute_run_fingerprint, run_training
from kerbline.learning.trees import Errors
from tests.support import assert_rows_equal, collect_rows

FEATURES = ("distance_mi", "borough", "constant")
SMALL_SETTINGS = BoostingParams(rounds=6, learning_rate=0.5, max_depth=2)


def make_trips_df(spark, count=400, partitions=2):
    """Build trips whose duration grows with distance and is higher in the borough that sorts second."""
    return spark.range(0, count, numPartitions=partitions).selectExpr(
        "id AS trip_id",
        "id % 20 * 1e0 AS distance_mi",
        "array('B', 'a', 'É')[id % 3] AS borough",
        "1e0 AS constant",
        "id % 20 / 20 + if(id % 3 = 1, 2, 0) AS duration_h",
    )


@pytest.fixture(scope="module")
def training_set(spark):
    return TrainingSet(make_trips_df(spark), FEATURES)


@pytest.fixture(scope="module")
def model(training_set):
    return training_set.fit(SMALL_SETTINGS)


def test_early_stopping_counts_patience_from_first_best_score():
    steps = list(iter_until_early_stop([5, 4, 4, 4, 3], patience=2))
    assert [(step.iteration, step.best_iteration) for step in steps] == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert len(list(iter_until_early_stop([5, 4, 4, 3], patience=2))) == 4


def test_categories_are_indexed_in_sort_order_and_marked_nominal(spark):
    encoded_df = fit_encoder(make_trips_df(spark), FEATURES).transform(
        make_trips_df(spark, 3)
    )
    assert collect_rows(encoded_df.select("borough", "borough_code")) == [
        ("B", 0),
        ("a", 1),
        ("É", 2),
    ]
    (nominal,) = encoded_df.schema["features"].metadata["ml_attr"]["attrs"]["nominal"]
    assert (nominal["idx"], nominal["name"]) == (1, "borough_code")


def test_model_is_independent_of_partitioning_and_row_order(spark, model):
    other_model = TrainingSet(
        make_trips_df(spark, partitions=7).orderBy(desc("trip_id")), FEATURES
    ).fit(SMALL_SETTINGS)
    assert collect_rows(predict(other_model, make_trips_df(spark))) == collect_rows(
        predict(model, make_trips_df(spark))
    )


def test_model_is_independent_of_core_count(spark, monkeypatch):
    # Use enough distinct distances that MLlib samples its candidate splits.
    trips_df = make_trips_df(spark, 100_000).withColumn(
        "distance_mi", F.hash("trip_id") / 2**31
    )
    trips_df = trips_df.withColumn("duration_h", sin(3 * col("distance_mi")))
    predictions = []
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        fitted_model = TrainingSet(trips_df, FEATURES).fit(
            replace(SMALL_SETTINGS, rounds=2)
        )
        predictions.append(
            predict(fitted_model, trips_df).select("predicted_h").toArrow()
        )
    assert predictions[0] == predictions[1]


def test_model_matches_mllib_gbt_regressor(spark):
    # More rows than the sample used for bin edges, but few enough to fit in one partition.
    trips_df = make_trips_df(spark, 20_000, 1).withColumn(
        "distance_mi", F.hash("trip_id") / 2**31
    )
    noise = F.hash("distance_mi") / 2**33
    trips_df = trips_df.withColumn(
        "duration_h", col("duration_h") * sin("distance_mi") + noise
    )
    train = TrainingSet(trips_df, FEATURES)
    params = replace(SMALL_SETTINGS, rounds=8, max_depth=3, max_bins=32)
    regressor = GBTRegressor(
        labelCol="duration_h",
        maxIter=8,
        maxDepth=3,
        stepSize=0.25,
        minInstancesPerNode=8,
        seed=123,
    )
    expected = (
        regressor.fit(train.vectors).transform(train.vectors).toPandas().prediction
    )
    predicted = predict(train.fit(params), trips_df).toPandas().predicted_h
    assert list(predicted) == pytest.approx(list(expected), abs=1e-9)


def test_incremental_training_matches_single_fit(
    spark, training_set, model, monkeypatch
):
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 4)
    run = run_training(
        training_set,
        make_trips_df(spark),
        SMALL_SETTINGS,
        "trial",
        publish=lambda report: None,
    )
    assert_rows_equal(
        predict(run.model, make_trips_df(spark)),
        collect_rows(predict(model, make_trips_df(spark))),
    )
    assert run.train_rmse == pytest.approx(
        boosting.rmse_by_round(model, training_set.vectors)
    )


def test_reloaded_model_gives_same_predictions_including_unseen_values(
    spark, model, tmp_path
):
    unseen_df = (
        make_trips_df(spark, 30)
        .replace("B", "New")
        .replace(3.0, math.inf, ["distance_mi"])
    )
    model.save(str(tmp_path / "model"))
    predicted = collect_rows(
        predict(PipelineModel.load(str(tmp_path / "model")), unseen_df)
    )
    assert predicted == collect_rows(predict(model, unseen_df))
    assert all(math.isfinite(row[-1]) for row in predicted)


def test_training_accepts_infinite_features_and_rejects_empty_input(spark):
    infinite_df = make_trips_df(spark).replace(19.0, math.inf, ["distance_mi"])
    TrainingSet(infinite_df, FEATURES).fit(replace(SMALL_SETTINGS, rounds=1))
    with pytest.raises(InputError, match="no rows to train on"):
        TrainingSet(make_trips_df(spark, 0), FEATURES)


def test_progress_is_published_before_next_tree_and_fitting_ends_at_early_stop(
    spark, training_set, monkeypatch
):
    holdout_df = predict(
        training_set.fit(replace(SMALL_SETTINGS, rounds=1)),
        make_trips_df(spark).drop("duration_h"),
    )
    holdout_df = holdout_df.withColumnRenamed("predicted_h", "duration_h")
    events, original_fit_tree = [], Errors.fit_tree
    monkeypatch.setattr(
        Errors,
        "fit_tree",
        lambda *args: events.append("fit") or original_fit_tree(*args),
    )

    def publish(report):
        events.append((report.iteration, report.rounds_fitted, report.is_last))

    params = replace(SMALL_SETTINGS, rounds=100, patience=3, monitor="test")
    run_training(training_set, holdout_df, params, "trial", publish, report_every=2)
    assert events == [
        "fit",
        (0, 1, False),
        "fit",
        "fit",
        (2, 3, False),
        "fit",
        (3, 4, True),
    ]


def test_training_error_plateau_truncates_model(spark):
    constant_label_df = make_trips_df(spark).withColumn("duration_h", lit(1.0))
    run = run_training(
        TrainingSet(constant_label_df, FEATURES),
        constant_label_df,
        replace(SMALL_SETTINGS, patience=2),
        "trial",
    )
    assert len(run.train_rmse) == run.model.stages[-1].getNumTrees == 3


def test_fingerprint_depends_on_data_and_params_but_not_partitioning(spark):
    original = compute_run_fingerprint(make_trips_df(spark), SMALL_SETTINGS)
    assert original == compute_run_fingerprint(
        make_trips_df(spark, partitions=5), SMALL_SETTINGS
    )
    assert original != compute_run_fingerprint(
        make_trips_df(spark).replace(399, 400, ["trip_id"]), SMALL_SETTINGS
    )
    assert original != compute_run_fingerprint(
        make_trips_df(spark), replace(SMALL_SETTINGS, seed=1)
    )
