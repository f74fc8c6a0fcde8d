"""Experiments for feature selection and hyperparameter tuning."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_samp

from kerbline.errors import InputError
from kerbline.learning.boosting import (
    BASIC_PARAMS,
    FULL_PARAMS,
    QUICK_PARAMS,
    BoostingParams,
    TrainingSet,
    compute_feature_importances,
)
from kerbline.learning.runs import TrainingRun, filter_split, run_training
from kerbline.operators.features import (
    BASIC_FEATURES,
    FULL_FEATURES,
    LABEL_COL,
    LEAKY_FEATURES,
    full_features,
    add_calendar_features,
)
from kerbline.operators.ordering import split_rows
from kerbline.plans.inputs import read_cleaned_trips, split_by_delivery
from kerbline.plans.preparation import build_features_basic, enrich_trips
from kerbline.session import run_concurrently
from kerbline.sources.run_log import append_to_run_log
from kerbline.storage import materialize, resolve_output_folder, create_small_dataframe


def compare_feature_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: BoostingParams = QUICK_PARAMS,
) -> DataFrame:
    """Train the same model on each dataset variant to measure the effect of cleaning and features.

    ``basic`` and ``full`` are the two training tables; ``unfiltered`` has the full features but
    none of the value filters. Each run is appended to ``run_log``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    basic_df, enriched_df = run_concurrently(
        spark,
        lambda: build_features_basic(spark, data_dir, out_dir),
        lambda: enrich_trips(spark, data_dir, out_dir),
    )
    variants = {
        "basic": (basic_df, BASIC_FEATURES),
        "full": (full_features(enriched_df), FULL_FEATURES),
        "unfiltered": (add_calendar_features(enriched_df), FULL_FEATURES),
    }

    def evaluate_variant(variant: str) -> tuple[TrainingRun, dict]:
        df, feature_cols = variants[variant]
        split_df = split_rows(df, seed=params.seed)
        train_set = TrainingSet(filter_split(split_df, "train"), feature_cols)
        run = run_training(
            train_set, filter_split(split_df, "test"), params, f"compare_{variant}"
        )
        count, mean, stddev = df.agg(
            F.count("*"), avg(LABEL_COL), stddev_samp(LABEL_COL)
        ).first()
        return run, {
            "variant": variant,
            "train_rows": train_set.count,
            "test_rows": count - train_set.count,
            "label_mean_h": mean,
            "label_stddev_h": stddev,
            "train_rmse": run.train_rmse[-1],
            "test_rmse": run.test_rmse[-1],
            "mean_only_train_rmse": (train_set.label_stddev or 0.0)
            * math.sqrt(1 - 1 / train_set.count),
        }

    results = run_concurrently(
        spark, *(partial(evaluate_variant, variant) for variant in variants)
    )
    for run, _ in results:
        append_to_run_log(spark, f"{out_dir}/run_log", run.summary)
    return create_small_dataframe(
        spark,
        (metrics for _, metrics in results),
        "variant string, train_rows bigint, test_rows bigint, label_mean_h double,"
        " label_stddev_h double, train_rmse double, test_rmse double, mean_only_train_rmse double",
    )


def tune_duration_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depths: Sequence[int] = (BASIC_PARAMS.max_depth, FULL_PARAMS.max_depth),
    learning_rates: Sequence[float] = (
        BASIC_PARAMS.learning_rate,
        FULL_PARAMS.learning_rate,
    ),
    rounds: int = 20,
) -> DataFrame:
    """Grid search over tree depth and learning rate, selecting by RMSE on the latest monthly batch.

    Ties go to the smaller depth, then the lower learning rate. Each run is logged.
    """
    split_df = materialize(split_by_delivery(spark, data_dir))
    train_set = TrainingSet(filter_split(split_df, "train"), FULL_FEATURES)
    validation_df = filter_split(split_df, "test")
    validation_count = validation_df.count()
    if not validation_count:
        raise InputError("the newest delivery has no clean trips to validate on")
    param_grid = [
        replace(FULL_PARAMS, rounds=rounds, max_depth=depth, learning_rate=rate)
        for depth, rate in sorted(product(depths, learning_rates))
    ]
    # Fit sequentially so the runs reuse the same binning and only one copy of the data is cached.
    runs = [
        run_training(train_set, validation_df, params, "tune") for params in param_grid
    ]
    run_log_path = f"{resolve_output_folder(spark, out_dir)}/run_log"
    for run in runs:
        append_to_run_log(spark, run_log_path, run.summary)
    best_run = min(runs, key=lambda run: run.test_rmse[-1])
    results = (
        {
            "max_depth": params.max_depth,
            "learning_rate": params.learning_rate,
            "rounds": rounds,
            "train_rows": train_set.count,
            "validation_rows": validation_count,
            "validation_rmse": run.test_rmse[-1],
            "chosen": run is best_run,
        }
        for params, run in zip(param_grid, runs, strict=True)
    )
    return create_small_dataframe(
        spark,
        results,
        "max_depth int, learning_rate double, rounds int, train_rows bigint,"
        " validation_rows bigint, validation_rmse double, chosen boolean",
    )


def feature_importance(
    spark: SparkSession, data_dir: str, params: BoostingParams = QUICK_PARAMS
) -> DataFrame:
    """Rank features by importance (share of error reduction) and flag those that leak the label."""
    model = TrainingSet(
        materialize(read_cleaned_trips(spark, data_dir)), FULL_FEATURES
    ).fit(params)
    importances = compute_feature_importances(model, FULL_FEATURES)
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    return create_small_dataframe(
        spark,
        (
            {
                "feature": name,
                "importance": importances[name],
                "rank": rank,
                "leaks_label": name in LEAKY_FEATURES,
            }
            for rank, name in enumerate(ranked_features, 1)
        ),
        "feature string, importance double, rank int, leaks_label boolean",
    )
