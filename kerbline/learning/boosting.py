"""Gradient-boosted trees for trip duration, packaged as MLlib pipelines with feature encoding."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any, Literal, NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    stddev_samp,
)

from kerbline.errors import InputError
from kerbline.learning.binning import compute_bin_edges
from kerbline.learning.blocks import PACKED_BLOCK_SCHEMA, pack, squares_by_step, unpack
from kerbline.learning.splitting import Node
from kerbline.learning.trees import Errors
from kerbline.operators.features import LABEL_COL
from kerbline.operators.ordering import DEFAULT_SEED
from kerbline.storage import freeze, resolve_output_folder

PREDICTION_COL = "predicted_h"
FEATURES_COL = "features"

_TREES_PER_CHECKPOINT = 25
_MAX_TREES_PER_PASS = 10
_MIN_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_TASK = 4_000_000
# Integer sums are exact in doubles up to 2 ** 53; one bit is reserved for rounding.
_MANTISSA_BITS = 52


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting with squared-error loss.

    Training stops after ``rounds`` trees, or early after ``patience`` consecutive trees that do not
    improve the RMSE on the ``monitor`` split.
    """

    rounds: int
    learning_rate: float
    max_depth: int
    min_leaf_rows: int = 8
    max_bins: int = 256
    patience: int = 50
    monitor: Literal["train", "test"] = "train"
    seed: int = DEFAULT_SEED

    @property
    def step_size(self) -> float:
        """Weight of each tree after the first, halved because the gradient is twice the residual."""
        return self.learning_rate / 2


BASIC_PARAMS = BoostingParams(rounds=500, learning_rate=0.01, max_depth=3)
FULL_PARAMS = BoostingParams(rounds=700, learning_rate=0.02, max_depth=4)
# Takes 35 passes over the data, compared with a few hundred to 2,800 for FULL_PARAMS.
QUICK_PARAMS = BoostingParams(rounds=5, learning_rate=0.7, max_depth=7, max_bins=64)


class EarlyStoppingState(NamedTuple):
    """The monitored ``score`` at one iteration, plus the lowest score so far and its iteration."""

    iteration: int
    score: float
    best_iteration: int
    best_score: float


class BoostingRound(NamedTuple):
    """The ``trees`` fitted so far and their ``rmse`` on each dataset split."""

    trees: Sequence[Node]
    rmse: dict[str, float]


def fit_encoder(rows: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a pipeline that assembles ``features``, in order, into a single vector column.

    Each string column is indexed alphabetically into a nominal ``<name>_code`` column, with one
    extra code for unseen values. Numeric columns pass through unchanged.
    """
    dtypes = dict(rows.dtypes)
    code_cols = {name: f"{name}_code" for name in features if dtypes[name] == "string"}
    stages = []
    if code_cols:
        stages.append(
            StringIndexer(
                inputCols=list(code_cols),
                outputCols=list(code_cols.values()),
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            )
        )
    input_cols = [code_cols.get(name, name) for name in features]
    stages.append(VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COL))
    return Pipeline(stages=stages).fit(rows.select(*code_cols).distinct())


def _task_count(rows: int, num_cores: int) -> int:
    """Keep the task count low, since every pass relaunches them; use full waves for large tables."""
    num_waves = math.ceil(rows / (num_cores * _MAX_ROWS_PER_TASK))
    return min(math.ceil(rows / _MIN_ROWS_PER_TASK), num_waves * num_cores)


def _repartition_round_robin(packed_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition round-robin, avoiding the local sort that a plain ``repartition`` performs."""
    row_index = monotonically_increasing_id() % 2**32
    partition_id = ((row_index + spark_partition_id()) % num_partitions).cast("int")
    return (
        packed_df.withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
        .drop("task")
    )


class TrainingSet:
    """Training data that is binned and checkpointed once, then reused across fits.

    The input is scanned up to five times, so pass a materialized DataFrame.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str], key: str = "trip_id"):
        self.features = tuple(features)
        label_stats = rows.agg(
            count("*"), avg(LABEL_COL), stddev_samp(LABEL_COL)
        ).first()
        self.count, self.label_mean, self.label_stddev = label_stats
        if not self.count:
            raise InputError("there are no rows to train on")
        if self.label_mean is None or not math.isfinite(self.label_mean):
            raise InputError("the labels to train on must be finite")
        self.encoder = fit_encoder(rows, features)
        self._labels = {
            name: labels
            for indexer in self.encoder.stages[:-1]
            for name, labels in zip(
                indexer.getInputCols(), indexer.labelsArray, strict=True
            )
        }
        self._categories = {
            name: len(labels) + 1 for name, labels in self._labels.items()
        }
        self._rows, self._key = rows, key
        self._binnings: dict[tuple[int, int], tuple[list[np.ndarray], DataFrame]] = {}

    @cached_property
    def vectors(self) -> DataFrame:
        """Labels and feature vectors, in the format expected by :func:`rmse_by_round`."""
        return self.encoder.transform(self._rows).select(LABEL_COL, FEATURES_COL)

    def fit(self, settings: BoostingParams) -> PipelineModel:
        """Fit all ``settings.rounds`` trees and return a model that accepts raw feature columns."""
        *_, last_round = self.grow(settings)
        return self.model_of(last_round.trees, settings)

    def grow(
        self,
        settings: BoostingParams,
        test: DataFrame | None = None,
        may_pause: Callable[[int], bool] = lambda iteration: False,
    ) -> Iterator[BoostingRound]:
        """Lazily fit one tree per round, also evaluating on ``test`` if given.

        Residuals are checkpointed periodically so that the cost per round stays constant.
        Each evaluation pass looks ahead to the next trees, but not past a round where ``may_pause``
        indicates the caller could pause or stop. With ``test``, every round requires a pass.
        """
        if (
            not 0 < settings.step_size <= 1
            or settings.min_leaf_rows < 1
            or settings.max_bins < 2
        ):
            raise ValueError(f"cannot fit trees with {settings}")
        edges, packed_df = self._binned(settings)
        if test is not None:
            packed_df = packed_df.union(self._pack(test, edges, is_test=True))
        num_tasks = _task_count(
            self.count, packed_df.sparkSession.sparkContext.defaultParallelism
        )
        sizes = [len(feature_edges) + 1 for feature_edges in edges]
        categorical = [self.features.index(name) for name in self._categories]
        # No tree increases the squared error, so this is an upper bound on any sum of residuals.
        max_residual_sum = self.count * math.hypot(
            self.label_mean, self.label_stddev or 0.0
        )
        unit = math.ldexp(1.0, math.frexp(max_residual_sum)[1] - _MANTISSA_BITS)
        trees = []
        tree_params = (settings.max_depth, settings.min_leaf_rows)
        max_lookahead = _MAX_TREES_PER_PASS if test is None else 1
        last_checkpoint = 0
        with closing(
            Errors(
                _repartition_round_robin(packed_df, num_tasks), sizes, categorical, unit
            )
        ) as residuals:
            while len(trees) < settings.rounds:
                learning_rate = settings.learning_rate if trees else 1.0
                trees.append(residuals.fit_tree(*tree_params, learning_rate))
                if not (rmse := residuals.known_rmse()):
                    limit = min(max_lookahead, settings.rounds - len(trees))
                    lookahead = next(
                        (n for n in range(limit) if may_pause(len(trees) - 1 + n)),
                        limit,
                    )
                    lookahead_splits = (
                        residuals.outline(
                            *tree_params, settings.learning_rate, lookahead
                        )
                        if lookahead
                        else []
                    )
                    if (
                        should_checkpoint := len(trees) - last_checkpoint
                        >= _TREES_PER_CHECKPOINT
                    ):
                        last_checkpoint = len(trees)
                    rmse = residuals.measure(should_checkpoint, lookahead_splits)
                yield BoostingRound(tuple(trees), rmse)

    def curve_of(
        self, trees: Sequence[Node], settings: BoostingParams, test: DataFrame
    ) -> list[float]:
        """Return the RMSE on ``test`` after each of ``trees``, or an empty list if it has no rows.

        Equivalent to :func:`rmse_by_round`, but much faster, using one pass over the binned rows.
        """
        edges, _ = self._binned(settings)
        sizes = [len(feature_edges) + 1 for feature_edges in edges]
        steps = [
            tree.as_step(settings.learning_rate if n else 1.0)
            for n, tree in enumerate(trees)
        ]
        packed_df = self._pack(test, edges, is_test=True)
        blocks_rdd = packed_df.rdd.mapPartitions(partial(unpack, sizes=sizes))
        sums_rdd = blocks_rdd.map(partial(squares_by_step, steps=steps))
        row_count, *sse_by_round = sums_rdd.fold(
            np.zeros(len(steps) + 1), np.add
        ).tolist()
        return [math.sqrt(sse / row_count) for sse in sse_by_round if row_count]

    def model_of(
        self, trees: Sequence[Node], settings: BoostingParams
    ) -> PipelineModel:
        """Build a pipeline model from ``trees``, which may be any prefix of a fitted ensemble."""
        edges, _ = self._binned(settings)
        booster = _build_gbt_model(self._rows.sparkSession, trees, edges, settings)
        return PipelineModel([*self.encoder.stages, booster])

    def _binned(self, settings: BoostingParams) -> tuple[list[np.ndarray], DataFrame]:
        """Return the cached per-feature bin edges and packed rows. Each category has its own bin."""
        cache_key = max([settings.max_bins, *self._categories.values()]), settings.seed
        if cache_key not in self._binnings:
            numeric_cols = [
                name for name in self.features if name not in self._categories
            ]
            edges_by_name = compute_bin_edges(
                self._rows, self.count, numeric_cols, self._key, *cache_key
            )
            edges_by_name |= {
                name: np.arange(0.5, size - 1)
                for name, size in self._categories.items()
            }
            edges = [edges_by_name[name] for name in self.features]
            self._binnings[cache_key] = edges, freeze(
                self._pack(self._rows, edges, is_test=False)
            )
        return self._binnings[cache_key]

    def _pack(
        self, rows: DataFrame, edges: Sequence[np.ndarray], is_test: bool
    ) -> DataFrame:
        col_names = (LABEL_COL, *self.features)
        columns = (
            name if name in self._labels else col(name).cast("double")
            for name in col_names
        )
        known_categories = [self._labels.get(name) for name in col_names]
        pack_batches = partial(
            pack, known=known_categories, edges=edges, is_test=is_test
        )
        return rows.select(*columns).mapInArrow(pack_batches, PACKED_BLOCK_SCHEMA)


def _to_mllib_nodes(
    root: Node, edges: Sequence[np.ndarray], scale: float
) -> list[dict[str, Any]]:
    """Convert a tree to MLlib's persisted node format. Node impurity (variance) is set to NaN."""
    nodes, records = [root], []
    for node_id, node in enumerate(nodes):
        prediction = scale * node.error
        gain = -1.0
        left_id = -1
        right_id = -1
        feature = -1
        left_categories_or_threshold = []
        num_categories = -1
        if node.children:
            gain = scale**2 * node.gain
            left_id = len(nodes)
            right_id = len(nodes) + 1
            nodes.extend(node.children)
            _, feature, condition = node.split
            if isinstance(condition, int):
                left_categories_or_threshold = [float(edges[feature][condition])]
            else:
                left_categories_or_threshold = np.flatnonzero(~condition).tolist()
                num_categories = len(condition)
        records.append(
            {
                "id": node_id,
                "prediction": prediction,
                "impurity": "NaN",
                "impurityStats": [node.rows, node.rows * prediction, "NaN"],
                "rawCount": node.rows,
                "gain": gain,
                "leftChild": left_id,
                "rightChild": right_id,
                "split": {
                    "featureIndex": feature,
                    "leftCategoriesOrThreshold": left_categories_or_threshold,
                    "numCategories": num_categories,
                },
            }
        )
    return records


def _build_gbt_model(
    spark: SparkSession,
    trees: Sequence[Node],
    edges: Sequence[np.ndarray],
    settings: BoostingParams,
) -> GBTRegressionModel:
    """Build a GBT model through Py4J, since only the JVM constructors accept existing trees.

    Each tree is sent as a single JSON string because per-node Py4J calls are slow.
    As in MLlib, every tree after the first predicts twice the residual.
    """
    gateway = spark.sparkContext._gateway
    ml = gateway.jvm.org.apache.spark.ml
    jackson = gateway.jvm.com.fasterxml.jackson
    mapper = jackson.databind.ObjectMapper()
    mapper.registerModule(jackson.module.scala.DefaultScalaModule())
    node_class = getattr(ml.tree, "DecisionTreeModelReadWrite$NodeData")
    array_class = gateway.new_array(node_class, 0).getClass()
    build_tree = ml.tree.DecisionTreeModelReadWrite.buildTreeFromNodes
    tree_class = ml.regression.DecisionTreeRegressionModel

    uid = f"GBTRegressor_{uuid.uuid4().hex[:12]}"
    java_trees = gateway.new_array(tree_class, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for index, root in enumerate(trees):
        nodes_json = json.dumps(_to_mllib_nodes(root, edges, 2.0 if index else 1.0))
        java_root = build_tree(mapper.readValue(nodes_json, array_class), "variance")
        java_trees[index] = tree_class(uid, java_root, len(edges))
        weights[index] = settings.step_size if index else 1.0
    model = _wrap_java_model(
        ml.regression.GBTRegressionModel(uid, java_trees, weights, len(edges))
    )
    model._set(
        featuresCol=FEATURES_COL,
        labelCol=LABEL_COL,
        predictionCol=PREDICTION_COL,
        maxIter=settings.rounds,
        stepSize=settings.step_size,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.max_bins,
        seed=settings.seed,
    )._transfer_params_to_java()
    return model


def _wrap_java_model(java_model: Any) -> GBTRegressionModel:
    """Wrap a JVM model manually; PySpark's constructor wraps every tree while scanning for params."""
    model = GBTRegressionModel()
    model._java_obj, model.trees = java_model, None
    model._resetUid(java_model.uid())
    del model.trees
    return model


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the ``predicted_h`` column to a batch or streaming DataFrame."""
    return model.transform(rows).select(*rows.columns, PREDICTION_COL)


def rmse_by_round(model: PipelineModel, encoded_df: DataFrame) -> list[float]:
    """Compute the RMSE after each tree in a single pass; return an empty list for empty input."""
    if encoded_df.isEmpty():
        return []
    return [
        math.sqrt(mse)
        for mse in model.stages[-1].evaluateEachIteration(encoded_df, "squared")
    ]


def iter_until_early_stop(
    scores: Iterable[float], patience: int
) -> Iterator[EarlyStoppingState]:
    """Yield a state per score until ``patience`` iterations pass without a strict improvement."""
    best_iteration, best_score = 0, math.inf
    for iteration, score in enumerate(scores):
        if score < best_score:
            best_iteration, best_score = iteration, score
        yield EarlyStoppingState(iteration, score, best_iteration, best_score)
        if iteration - best_iteration >= patience:
            return


def compute_feature_gains(
    model: PipelineModel, features: Sequence[str]
) -> dict[str, float]:
    """Compute each feature's total reduction in the sum of squared training errors.

    A split reduces its tree's squared error by gain times row count. Trees after the first fit twice
    the residual with weight w, so their reduction is scaled by w(1 - w), which MLlib's importances
    ignore. MLlib exposes node row counts only in a saved model, so the model is saved and read back.
    """
    spark = SparkSession.active()
    booster = model.stages[-1]
    booster.save(model_path := resolve_output_folder(spark))
    splits_df = spark.read.parquet(f"{model_path}/data").filter(
        "nodeData.leftChild >= 0"
    )
    total_gain = F.sum(col("nodeData.gain") * col("nodeData.rawCount"))
    gains_df = splits_df.groupBy("treeID", "nodeData.split.featureIndex").agg(
        total_gain
    )
    scale_factors = [
        1.0,
        *(weight * (1 - weight) for weight in booster.treeWeights[1:]),
    ]
    reductions = dict.fromkeys(features, 0.0)
    for tree_id, feature_index, gain in sorted(gains_df.collect()):
        reductions[features[feature_index]] += scale_factors[tree_id] * gain
    return reductions


def compute_feature_importances(
    model: PipelineModel, features: Sequence[str]
) -> dict[str, float]:
    """Compute each feature's fraction of the total error reduction; 0 if no split uses it."""
    reductions = compute_feature_gains(model, features)
    total = sum(reductions.values()) or 1.0
    return {name: reduction / total for name, reduction in reductions.items()}
