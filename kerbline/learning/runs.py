"""Training runs: a fitted model with its learning curve and run log summary."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, fields
from itertools import tee, zip_longest
from typing import Any, NamedTuple, Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from kerbline.errors import InputError
from kerbline.learning.boosting import (
    EarlyStoppingState,
    BoostingParams,
    TrainingSet,
    iter_until_early_stop,
)
from kerbline.learning.evaluation import SCORE_DECIMALS
from kerbline.storage import (
    exists,
    list_names,
    read_json_record,
    create_small_dataframe,
    write_json_record,
)

log = logging.getLogger(__name__)

REPORT_INTERVAL = 100


class ProgressReport(NamedTuple):
    """Training progress after a boosting round."""

    iteration: int
    train_rmse: float
    test_rmse: float
    best_iteration: int
    best_score: float
    rounds_fitted: int
    is_last: bool


@dataclass(frozen=True)
class RunMetrics:
    """A run's ``train_rmse`` and ``test_rmse`` after each tree, and its log ``summary``."""

    train_rmse: list[float]
    test_rmse: list[float]
    summary: dict[str, Any]

    def curve(self, spark: SparkSession) -> DataFrame:
        """Return the train and test RMSE after each zero-based ``iteration``."""
        points = (
            {"iteration": iteration, "train_rmse": train, "test_rmse": test}
            for iteration, (train, test) in enumerate(
                zip_longest(self.train_rmse, self.test_rmse)
            )
        )
        return create_small_dataframe(
            spark, points, "iteration int, train_rmse double, test_rmse double"
        )

    @classmethod
    def load(cls, spark: SparkSession, run_dir: str) -> Self:
        """Load only the metrics of a saved run, which is much faster than loading its model."""
        return cls(**read_json_record(spark, f"{run_dir}/run.json"))


@dataclass(frozen=True)
class TrainingRun(RunMetrics):
    """A fitted ``model`` with its metrics."""

    model: PipelineModel

    def save(self, spark: SparkSession, runs_dir: str) -> str:
        """Save the run to a new directory under ``runs_dir`` and return its path."""
        run_dir = f"{runs_dir}/{self.summary['run_id']}"
        self.model.save(f"{run_dir}/model")
        metrics = {
            field.name: getattr(self, field.name) for field in fields(RunMetrics)
        }
        write_json_record(spark, f"{run_dir}/run.json", metrics)
        return run_dir

    @classmethod
    def load(cls, spark: SparkSession, run_dir: str) -> Self:
        """Load a run from the directory returned by :meth:`save`."""
        return cls(
            **vars(RunMetrics.load(spark, run_dir)),
            model=PipelineModel.load(f"{run_dir}/model"),
        )


def find_completed_run(spark: SparkSession, runs_dir: str) -> str | None:
    """Return the directory of a fully saved run under ``runs_dir``, or None if there is none."""
    candidates = (f"{runs_dir}/{name}" for name in list_names(spark, runs_dir))
    return next(
        (run_dir for run_dir in candidates if exists(spark, f"{run_dir}/run.json")),
        None,
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split, ``train`` or ``test``."""
    return df.filter(col("split") == split)


def _fit_with_early_stopping(
    train: TrainingSet,
    test: DataFrame,
    params: BoostingParams,
    publish: Callable[[ProgressReport], None] | None,
    report_every: int,
) -> tuple[PipelineModel, dict[str, list[float]], EarlyStoppingState]:
    monitors_test = publish is not None or params.monitor == "test"
    if monitors_test and test.isEmpty():
        raise InputError("there are no test rows to watch")
    curves = {"train": [], "test": []}

    def should_report(iteration: int) -> bool:
        return publish is not None and iteration % report_every == 0

    def may_report_or_stop(iteration: int) -> bool:
        best_iteration = state.best_iteration if curves["train"] else 0
        return should_report(iteration) or iteration - best_iteration >= params.patience

    with closing(
        train.grow(params, test if monitors_test else None, may_report_or_stop)
    ) as round_iter:
        rounds, monitored_rounds = tee(round_iter)
        scores = (result.rmse[params.monitor] for result in monitored_rounds)
        for state in iter_until_early_stop(scores, params.patience):
            trees, rmse = next(rounds)
            for split, score in rmse.items():
                curves[split].append(score)
            should_stop_early = (
                state.iteration - state.best_iteration >= params.patience
            )
            is_last = should_stop_early or len(trees) == params.rounds
            if publish and (is_last or should_report(state.iteration)):
                metrics = (
                    rmse["train"],
                    rmse["test"],
                    state.best_iteration,
                    state.best_score,
                )
                report = ProgressReport(state.iteration, *metrics, len(trees), is_last)
                log.info("%s", report)
                publish(report)
    model = train.model_of(trees, params)
    if not monitors_test:
        curves["test"] = train.curve_of(trees, params, test)
    return model, curves, state


def run_training(
    train: TrainingSet,
    test: DataFrame,
    params: BoostingParams,
    preset: str,
    publish: Callable[[ProgressReport], None] | None = None,
    report_every: int = REPORT_INTERVAL,
) -> TrainingRun:
    """Fit on ``train`` with early stopping, and evaluate both splits after every tree.

    Trees are fitted one at a time, and all trees up to the stopping round are kept. If ``publish``
    is given, the first, the last and every ``report_every``-th round are logged and published
    before the next round starts.
    """
    log.info("fitting up to %d trees to %d rows", params.rounds, train.count)
    model, curves, state = _fit_with_early_stopping(
        train, test, params, publish, report_every
    )
    scores = {
        f"{split}_score": round(c[-1], SCORE_DECIMALS)
        for split, c in curves.items()
        if c
    }
    summary = {
        "run_id": uuid.uuid4().hex,
        "preset": preset,
        "best_iteration": state.best_iteration,
        "best_score": state.best_score,
        **scores,
        "features": ", ".join(train.features),
        "feature_count": len(train.features),
        "params": json.dumps({"loss": "squared_error", **asdict(params)}),
        "train_rows": train.count,
        "label_mean_h": train.label_mean,
        "label_stddev_h": train.label_stddev,
    }
    return TrainingRun(curves["train"], curves["test"], summary, model)


def train_and_evaluate(
    df: DataFrame,
    features: Sequence[str],
    params: BoostingParams,
    preset: str,
    **report_kwargs: Any,
) -> TrainingRun:
    """Call :func:`run_training` on a DataFrame that has a ``split`` column."""
    train = TrainingSet(filter_split(df, "train"), features)
    return run_training(
        train, filter_split(df, "test"), params, preset, **report_kwargs
    )


def compute_run_fingerprint(df: DataFrame, params: BoostingParams) -> str:
    """Return a hash of a run's schema, data and parameters, independent of row order."""
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    run_key = (df.dtypes, tuple(df.agg(count("*"), checksum).first()), params)
    return hashlib.sha256(repr(run_key).encode()).hexdigest()[:20]
