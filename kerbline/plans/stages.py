"""Resumable end-to-end pipeline from weather API responses and raw trips to an evaluated model."""

import logging
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from kerbline.errors import ConfigurationError
from kerbline.learning.boosting import (
    PREDICTION_COL,
    QUICK_PARAMS,
    BoostingParams,
    predict,
)
from kerbline.learning.evaluation import mae, with_errors
from kerbline.learning.runs import TrainingRun, filter_split, train_and_evaluate
from kerbline.operators.features import FULL_FEATURES, LABEL_COL, enrich, full_features
from kerbline.operators.ordering import split_rows
from kerbline.plans.weather import (
    CITY_LAT,
    CITY_LON,
    FIRST_DAY,
    LAST_DAY,
    export_city_weather,
)
from kerbline.sources.csv_files import read_weather_csv
from kerbline.sources.run_log import append_to_run_log
from kerbline.sources.tables import read_tables
from kerbline.storage import (
    exists,
    resolve_output_folder,
    read_json_record,
    save,
    create_small_dataframe,
    write_json_record,
)

log = logging.getLogger(__name__)

Stage = Literal["weather", "enriched", "features", "train", "test"]
STAGES = get_args(Stage)


@dataclass(frozen=True)
class _StageRunner:
    """One method per stage. Stages share data only through saved output, and return metrics."""

    spark: SparkSession
    data_dir: str
    out_dir: str
    weather_choice: dict
    settings: BoostingParams

    def marker(self, stage: str) -> str:
        return f"{self.out_dir}/finished/{stage}.json"

    def weather(self) -> dict:
        hourly_weather = export_city_weather(
            self.spark, self.data_dir, self.out_dir, **self.weather_choice
        )
        return {"row_count": hourly_weather.count()}

    def enriched(self) -> dict:
        trips, zones = read_tables(self.spark, self.data_dir, "trips", "zones")
        weather = read_weather_csv(self.spark, f"{self.out_dir}/weather_csv")
        enriched = save(enrich(trips, zones, weather), f"{self.out_dir}/enriched")
        return {"row_count": enriched.count()}

    def features(self) -> dict:
        features = full_features(self.spark.read.parquet(f"{self.out_dir}/enriched"))
        return {"row_count": save(features, f"{self.out_dir}/features_full").count()}

    def train(self) -> dict:
        features = self._split_features
        run = train_and_evaluate(features, FULL_FEATURES, self.settings, "stages")
        run_dir = run.save(self.spark, f"{self.out_dir}/runs")
        return {
            **_compute_error_metrics(
                predict(run.model, filter_split(features, "train"))
            ),
            "run_folder": run_dir,
        }

    def test(self) -> dict:
        run_dir = read_json_record(self.spark, self.marker("train"))["run_folder"]
        run = TrainingRun.load(self.spark, run_dir)
        scored = predict(run.model, filter_split(self._split_features, "test"))
        predictions = with_errors(scored.select("trip_id", LABEL_COL, PREDICTION_COL))
        saved_predictions = save(predictions, f"{run_dir}/predictions")
        append_to_run_log(self.spark, f"{self.out_dir}/run_log", run.summary)
        return _compute_error_metrics(saved_predictions)

    @cached_property
    def _split_features(self) -> DataFrame:
        features = self.spark.read.parquet(f"{self.out_dir}/features_full")
        return split_rows(features, seed=self.settings.seed)


def _compute_error_metrics(predictions: DataFrame) -> dict:
    return (
        predictions.agg(count("*").alias("row_count"), mae().alias("mae_h"))
        .first()
        .asDict()
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lat: float = CITY_LAT,
    lon: float = CITY_LON,
    first_day: str = FIRST_DAY,
    last_day: str = LAST_DAY,
    settings: BoostingParams = QUICK_PARAMS,
    stop_after: Stage = "test",
) -> DataFrame:
    """Export the weather, enrich and clean the trips, train and score. Return one row per stage.

    Each stage writes a completion marker to ``finished`` after all of its output. A rerun with the
    same ``out_dir`` skips the completed stages and restarts the interrupted one, so partial output
    is never read.
    """
    weather_params = {
        "lat": lat,
        "lon": lon,
        "first_day": first_day,
        "last_day": last_day,
    }
    runner = _StageRunner(
        spark, data_dir, resolve_output_folder(spark, out_dir), weather_params, settings
    )
    parameters = {"data_dir": data_dir, **weather_params, **asdict(settings)}
    parameters_path = f"{runner.out_dir}/parameters.json"
    if not exists(spark, parameters_path):
        write_json_record(spark, parameters_path, parameters)
    elif read_json_record(spark, parameters_path) != parameters:
        raise ConfigurationError(
            f"{runner.out_dir} holds a run with other parameters; choose a new folder"
        )

    report = []
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        if exists(spark, runner.marker(stage)):
            log.info("stage %s is already finished", stage)
        else:
            write_json_record(spark, runner.marker(stage), getattr(runner, stage)())
        report.append({"stage": stage, **read_json_record(spark, runner.marker(stage))})
    return create_small_dataframe(
        spark, report, "stage string, row_count bigint, mae_h double"
    )
