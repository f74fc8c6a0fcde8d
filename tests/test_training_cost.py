"""Performance tests that bound the stage count, shuffled columns and storage used by training."""

from dataclasses import replace
from pathlib import Path
from threading import get_ident
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sin, xxhash64

from kerbline.learning import binning, blocks, boosting
from kerbline.learning.boosting import TrainingSet
from kerbline.learning.runs import run_training
from kerbline.learning.tally import HistogramCache
from kerbline.learning.trees import Errors
from tests.support import collect_rows
from tests.test_learning import FEATURES, SMALL_SETTINGS, make_trips_df

SLOW_SETTINGS = replace(SMALL_SETTINGS, rounds=16, learning_rate=0.1, max_depth=3)


def count_stages(spark, action):
    """Return the number of stages executed by the Spark jobs that ``action`` triggers."""
    context = spark.sparkContext
    job_group = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(1 for stage in stages if stage and stage.numCompletedTasks)


def list_checkpoint_files(spark):
    return set(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*/part-*")
    )


@pytest.fixture(scope="module")
def train(spark):
    """Return a training set warmed up by a previous fit."""
    train = TrainingSet(make_trips_df(spark), FEATURES)
    train.fit(replace(SMALL_SETTINGS, rounds=1))
    return train


def test_tree_takes_one_stage_per_level(spark, train):
    one_round_stages = count_stages(
        spark, lambda: train.fit(replace(SMALL_SETTINGS, rounds=1))
    )
    three_round_stages = count_stages(
        spark, lambda: train.fit(replace(SMALL_SETTINGS, rounds=3))
    )
    assert three_round_stages - one_round_stages == 2 * SMALL_SETTINGS.max_depth


def test_tracking_train_and_test_rmse_adds_no_stages(spark, train):
    rounds = train.grow(SMALL_SETTINGS, make_trips_df(spark))
    assert next(rounds).rmse.keys() == {"train", "test"}
    assert count_stages(spark, lambda: next(rounds)) == SMALL_SETTINGS.max_depth
    rounds.close()


def test_long_fit_cleans_up_cached_rdds_and_checkpoints(spark, train, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    files_before = list_checkpoint_files(spark)
    rdds_before = set(get_cached_rdds())
    assert (
        len(list(train.grow(SMALL_SETTINGS, make_trips_df(spark))))
        == SMALL_SETTINGS.rounds
    )
    assert (
        list_checkpoint_files(spark) <= files_before
        and set(get_cached_rdds()) <= rdds_before
    )


def test_rounds_after_early_stopping_add_no_stages(spark):
    constant_label_df = make_trips_df(spark).withColumn("duration_h", lit(1.0))

    def count_training_stages(rounds):
        settings = replace(SMALL_SETTINGS, rounds=rounds, patience=1, monitor="test")
        train = TrainingSet(constant_label_df, FEATURES)
        return count_stages(
            spark, lambda: run_training(train, constant_label_df, settings, "trial")
        )

    assert count_training_stages(12) == count_training_stages(2)


def test_bins_are_reused_across_depths_and_learning_rates(spark, train):
    stump_settings = replace(SMALL_SETTINGS, rounds=1, max_depth=1, learning_rate=0.1)
    # One stage each to repartition the binned rows, aggregate the root node and compute the error.
    assert count_stages(spark, lambda: train.fit(stump_settings)) == 3


def test_stored_row_size_is_label_plus_one_byte_per_feature(spark, monkeypatch):
    stored_dfs, original_freeze = [], boosting.freeze
    monkeypatch.setattr(
        boosting, "freeze", lambda df: stored_dfs.append(df) or original_freeze(df)
    )
    train = TrainingSet(make_trips_df(spark), FEATURES)
    train.fit(replace(SMALL_SETTINGS, rounds=1))
    total_bytes = sum(df.toArrow().nbytes for df in stored_dfs)
    assert total_bytes / train.count == pytest.approx(8 + len(FEATURES), abs=1)


def test_no_unbinned_feature_is_repartitioned(spark, monkeypatch):
    df = make_trips_df(spark, 20_000)
    shuffled_columns = set()
    repartition = type(df).repartition
    monkeypatch.setattr(
        type(df),
        "repartition",
        lambda *args: shuffled_columns.update(args[0].columns) or repartition(*args),
    )
    TrainingSet(df, FEATURES).fit(replace(SMALL_SETTINGS, rounds=1, max_bins=32))
    assert shuffled_columns and shuffled_columns.isdisjoint(FEATURES)


def make_nonlinear_trips_df(spark):
    """Build trips with nonlinear durations that need many trees to fit, plus two weak features."""
    feature_names = "distance_mi", "rain", "wind"
    random_features = {
        name: F.hash("trip_id", lit(name)) / 2**31 for name in feature_names
    }
    weather_effect = 0.1 * col("rain") + 0.1 * col("wind")
    duration_h = sin(3 * col("distance_mi")) * (1 + col("trip_id") % 3) + weather_effect
    return (
        make_trips_df(spark, 3000)
        .withColumns(random_features)
        .withColumn("duration_h", duration_h)
    )


def test_later_trees_take_one_stage_for_all_levels(spark):
    rounds = TrainingSet(make_nonlinear_trips_df(spark), FEATURES).grow(SLOW_SETTINGS)
    for _ in range(10):
        next(rounds)
    assert count_stages(spark, lambda: list(rounds)) == SLOW_SETTINGS.rounds - 10


def test_speculative_splits_do_not_change_model(spark, monkeypatch):
    df = make_nonlinear_trips_df(spark)
    train = TrainingSet(df, (*FEATURES, "rain", "wind"))

    def fit_and_predict():
        return collect_rows(
            boosting.predict(train.fit(replace(SLOW_SETTINGS, rounds=13)), df)
        )

    expected = fit_and_predict()
    monkeypatch.setattr(Errors, "outline", lambda *_: [(0, 0, 127), (1, 3, 9)])
    assert fit_and_predict() == expected
    monkeypatch.setattr(Errors, "outline", lambda *_: [])
    assert fit_and_predict() == expected


def test_fitting_multiple_trees_per_stage_gives_identical_trees(spark, monkeypatch):
    train = TrainingSet(make_nonlinear_trips_df(spark), FEATURES)
    settings = replace(SLOW_SETTINGS, rounds=40, max_depth=2)
    round_iter = train.grow(settings)
    rounds = [next(round_iter) for _ in range(20)]
    assert count_stages(spark, lambda: rounds.extend(round_iter)) <= 8

    monkeypatch.setattr(boosting, "_MAX_TREES_PER_PASS", 1)
    unbatched_rounds = list(train.grow(settings))
    assert repr(rounds[-1].trees) == repr(unbatched_rounds[-1].trees)
    expected_rmse = [step.rmse["train"] for step in unbatched_rounds]
    assert [step.rmse["train"] for step in rounds] == pytest.approx(
        expected_rmse, rel=1e-12
    )


def test_histogram_cache_is_exact_until_tree_splits_cached_group():
    rng = np.random.default_rng(1)
    bin_counts = [8, 3, 5]
    bins = [rng.integers(num_bins, size=500, dtype=np.uint8) for num_bins in bin_counts]
    block = False, bins, rng.integers(-999, 999, 500).astype(float)
    middle_bin_mask = np.array([False, True, False])
    splits = [(0, 0, 3), (0, 1, middle_bin_mask), (1, 1, middle_bin_mask), (0, 0, 6)]
    before, sums = blocks.outline_sums(block, [], bin_counts, splits)
    cache = HistogramCache(sums, bin_counts)
    step = ([(0, 1, middle_bin_mask)], np.array([7.0, -20.0]))

    after, expected = blocks.outline_sums(block, [step], bin_counts, [(0, 0, 3)])
    assert cache.advance(step) == before[0, 1] - after[0, 1]
    uncached_splits = [(0, 0, 3), (1, 2, 1)]
    cached_sums = cache.leaf_sums(uncached_splits, [0, 1, 2])
    assert cached_sums.keys() == {0} and cached_sums[0].tolist() == expected[0].tolist()
    assert cache.advance((uncached_splits, np.array([1.0, 2.0, 3.0]))) is None


def test_histograms_for_many_leaves_are_aggregated_on_executors(
    spark, train, monkeypatch
):
    monkeypatch.setattr(boosting, "_task_count", lambda *_: 16)
    monkeypatch.setattr(Errors, "outline", lambda *_: [(n, 0, n) for n in range(127)])
    rounds = train.grow(replace(SMALL_SETTINGS, max_depth=1))
    next(rounds)
    assert count_stages(spark, lambda: next(rounds)) == 2
    rounds.close()


def test_oversized_joint_histogram_falls_back_to_one_stage_per_level(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "_MAX_PREVIEW_CELLS", 2)
    df = make_nonlinear_trips_df(spark)
    rounds = TrainingSet(df, FEATURES).grow(SLOW_SETTINGS, df)
    for _ in range(10):
        next(rounds)
    assert count_stages(spark, lambda: next(rounds)) == SLOW_SETTINGS.max_depth
    rounds.close()


def test_model_conversion_makes_few_py4j_calls_per_tree(spark, monkeypatch):
    train = TrainingSet(make_nonlinear_trips_df(spark), FEATURES)
    deep_settings = replace(SMALL_SETTINGS, rounds=1, max_depth=4)
    ((trees, _),) = train.grow(deep_settings)
    client = spark.sparkContext._gateway._gateway_client
    thread_ids = []
    send_command = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda *args, **kwargs: thread_ids.append(get_ident())
        or send_command(*args, **kwargs),
    )
    model = train.model_of(trees * 100, deep_settings)
    assert thread_ids.count(get_ident()) < 10 * 100
    assert [tree.numNodes for tree in model.stages[-1].trees] == [31] * 100


def test_holdout_rmse_matches_mllib_without_evaluate_each_iteration(spark, monkeypatch):
    train = TrainingSet(make_nonlinear_trips_df(spark), FEATURES)
    test_df = (
        make_nonlinear_trips_df(spark).filter("trip_id % 7 = 0").replace("B", "New")
    )
    with monkeypatch.context() as patch:
        patch.delattr(GBTRegressionModel, "evaluateEachIteration")
        run = run_training(train, test_df, SMALL_SETTINGS, "trial")
    expected = boosting.rmse_by_round(run.model, train.encoder.transform(test_df))
    assert run.test_rmse == pytest.approx(expected, rel=1e-12)
    assert (
        run_training(
            train, test_df.limit(0), replace(SMALL_SETTINGS, rounds=1), "trial"
        ).test_rmse
        == []
    )


def get_distance_bin_edges(df):
    edges = binning.compute_bin_edges(df, df.count(), ["distance_mi"], "trip_id", 32, 1)
    return edges["distance_mi"].tolist()


def test_sampling_shuffles_only_keys_with_bounded_fan_out(spark, monkeypatch):
    df = make_trips_df(spark, 150_000).withColumn(
        "distance_mi", F.hash("trip_id") / 2**31
    )
    expected_edges = get_distance_bin_edges(df)
    shuffles = []
    monkeypatch.setattr(binning, "_MAX_UNBUFFERED_TASKS", 3)

    def spy_on(shuffle):
        return lambda *args: shuffles.append((args[0].columns, args[1])) or shuffle(
            *args
        )

    for name in ("repartition", "repartitionById"):
        monkeypatch.setattr(type(df), name, spy_on(getattr(type(df), name)))
    assert get_distance_bin_edges(df) == expected_edges
    assert shuffles == [(["trip_id"], 2), (["trip_id"], 3)]


@pytest.mark.parametrize("key", ["trip_id div 2", "if(trip_id % 9 = 0, null, trip_id)"])
def test_rows_with_duplicate_or_null_keys_are_sampled_individually(spark, key):
    df = make_trips_df(spark, 20_000).withColumn(
        "distance_mi", F.hash("trip_id") / 2**31
    )
    df = df.withColumn("trip_id", expr(key))
    row_number = F.row_number().over(Window.orderBy("trip_id", xxhash64("distance_mi")))
    assert get_distance_bin_edges(df) == get_distance_bin_edges(
        df.withColumn("trip_id", row_number)
    )


def test_binned_rows_are_partitioned_evenly_without_sort(spark, configure, monkeypatch):
    partitioned_dfs = []
    monkeypatch.setattr(
        boosting,
        "Errors",
        lambda *args: partitioned_dfs.append(args[0]) or Errors(*args),
    )
    monkeypatch.setattr(boosting, "_task_count", lambda *_: 4)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    TrainingSet(make_trips_df(spark), FEATURES).fit(replace(SMALL_SETTINGS, rounds=1))
    (packed_df,) = partitioned_dfs
    assert packed_df.rdd.glom().map(len).collect() == [10] * 4
    assert (
        "RoundRobinPartitioning"
        not in packed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_monitored_fit_skips_lookahead_at_progress_reports_and_early_stop(
    spark, train, monkeypatch
):
    holdout_df = boosting.predict(
        train.fit(replace(SMALL_SETTINGS, rounds=1)), make_trips_df(spark)
    )
    holdout_df = holdout_df.withColumn("duration_h", col("predicted_h"))
    events, original_outline = [], Errors.outline
    monkeypatch.setattr(
        Errors,
        "outline",
        lambda *args: events.append("ahead") or original_outline(*args),
    )
    settings = replace(SMALL_SETTINGS, rounds=100, patience=5, monitor="test")
    run_training(
        train,
        holdout_df,
        settings,
        "trial",
        lambda step: events.append(step.iteration),
        3,
    )
    assert events == [0, "ahead", "ahead", 3, "ahead", 5]


def test_binning_avoids_per_row_encoder_udf(spark, monkeypatch):
    stored_dfs, original_freeze = [], boosting.freeze
    monkeypatch.setattr(
        boosting, "freeze", lambda df: stored_dfs.append(df) or original_freeze(df)
    )
    trips_df = make_trips_df(spark).replace("B", None)
    train = TrainingSet(trips_df, FEATURES)
    run = run_training(train, trips_df, replace(SMALL_SETTINGS, rounds=2), "trial")
    assert "UDF" not in stored_dfs[0]._jdf.queryExecution().optimizedPlan().toString()
    assert run.train_rmse == pytest.approx(
        boosting.rmse_by_round(run.model, train.vectors)
    )


@pytest.mark.parametrize("count", [0, 1, 80, 81, 300])
def test_value_on_bin_edge_falls_in_lower_bin(count):
    edges = np.arange(count, dtype=float)
    values = np.r_[-np.inf, np.arange(-1, 302, 0.5), np.inf]
    assert (
        blocks.bin_indices(values, edges).tolist()
        == edges.searchsorted(values).tolist()
    )
