import pyarrow.parquet as pq
import pytest

from kerbline.plans.traces import backtest_street_speeds, learn_street_speeds
from kerbline.plans.traces_sql import HELD_OUT_DRIVING_TIMES
from kerbline.storage import materialize
from tests.records import make_edge, make_node, make_trace, make_weather_hour
from tests.support import assert_rows_equal, assert_tables_equal, run_sql, write_tables


def write_town_tables(data_dir, *traces):
    return write_tables(
        data_dir,
        road_nodes=[make_node(n, 40.0, n / 100) for n in (1, 2, 3)],
        road_edges=[
            make_edge(1, 2, 1000.0),
            make_edge(2, 3, 500.0),
            make_edge(3, 1, 2000.0),
        ],
        weather=[make_weather_hour("2025-01-10 09:00", precipitation=0.4)],
        trip_traces=[step for steps in traces for step in steps],
    )


def test_speeds_use_consecutive_steps_and_exclude_long_waits(spark, tmp_path):
    typical_traces = [
        make_trace(n, "2025-01-10 08:40", (1, 0), (2, 90 + 20 * (n % 2)))
        for n in range(20)
    ]
    first_step, _, third_step = make_trace(
        20, "2025-01-10 08:40", (1, 0), (3, 50), (2, 100)
    )
    data_dir = write_town_tables(
        tmp_path,
        *typical_traces * 2,
        [first_step, third_step],
        make_trace(21, "2025-01-10 08:40", (1, 0), (2, 9000)),
        make_trace(
            22, "2025-03-09 02:10", (2, 0), (3, 45), (1, 45), (3, 99), (1, None)
        ),
    )
    assert_rows_equal(
        learn_street_speeds(spark, data_dir),
        [("Town", 1, 2, 8, "rain", 20, 36.0), ("Town", 2, 3, 2, "unknown", 1, 40.0)],
    )


def test_predictions_fall_back_from_hourly_to_edge_to_overall_speed(spark, tmp_path):
    data_dir = write_town_tables(
        tmp_path,
        make_trace(2, "2025-01-01 08:00", (1, 0), (2, 100)),
        make_trace(3, "2025-01-02 17:00", (1, 0), (2, 300)),
        make_trace(4, "2025-01-03 17:00", (2, 0), (3, 40)),
        make_trace(5, "2025-01-04 18:00", (2, 0), (3, 100)),
        make_trace(1, "2025-01-05 08:00", (1, 0), (2, 10), (3, 20), (1, 600)),
    )
    predicted_h = (100 + 70 + 360) / 3600
    baseline_h = 630 / 3600
    backtest_df = backtest_street_speeds(spark, data_dir, data_dir)
    assert_rows_equal(
        backtest_df, [(1, 3, 3500.0, 600 / 3600, predicted_h, baseline_h)]
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "backtest_errors"), [(70 / 3600, 30 / 3600)]
    )


def test_predictions_are_null_without_training_trips(spark, tmp_path):
    data_dir = write_town_tables(
        tmp_path, make_trace(1, "2025-01-05 08:00", (1, 0), (2, 36))
    )
    assert_rows_equal(
        backtest_street_speeds(spark, data_dir), [(1, 1, 1000.0, 0.01, None, None)]
    )


def test_backtest_is_empty_without_edge_traversals(spark, tmp_path):
    unmatched_trace = make_trace(1, "2025-01-05 08:00", (2, 0), (1, 36), (None, 50))
    assert backtest_street_speeds(
        spark, write_town_tables(tmp_path / "a", unmatched_trace)
    ).isEmpty()
    assert backtest_street_speeds(spark, write_town_tables(tmp_path / "b")).isEmpty()


def test_backtest_matches_sql_with_skew_duplicates_and_nulls(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_traces = [
        make_trace(n, "2025-01-10 08:40", (1, -n), (2, 60 + n % 7 - n))
        for n in range(2000)
    ]
    incomplete_trace = make_trace(
        2000, "2025-01-11 08:00", (2, 0), (3, 40), (None, 50), (1, 60), (2, None)
    )
    data_dir = write_town_tables(
        tmp_path, *skewed_traces, *skewed_traces[:50], incomplete_trace
    )
    backtest_df = backtest_street_speeds(spark, data_dir)
    assert backtest_df.count() == 401
    assert_tables_equal(backtest_df, run_sql(data_dir, HELD_OUT_DRIVING_TIMES))


@pytest.fixture
def rows_read(spark, tmp_path, monkeypatch):
    """Backtest ten single-edge traces and return the rows read per scratch table, keyed by its columns."""
    accumulators = {}

    def materialize_with_counter(df, **options):
        accumulator = accumulators[" ".join(df.columns)] = (
            spark.sparkContext.accumulator(0)
        )

        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return materialize(df, **options).mapInArrow(count_rows, df.schema)

    for module in (
        "kerbline.learning.passages",
        "kerbline.plans.traces",
        "kerbline.storage",
    ):
        monkeypatch.setattr(f"{module}.materialize", materialize_with_counter)
    hourly_traces = (
        make_trace(n, f"2025-01-10 0{n}:00", (1, 0), (2, 90 + n)) for n in range(10)
    )
    backtest_street_speeds(spark, write_town_tables(tmp_path, *hourly_traces))
    return {columns: accumulator.value for columns, accumulator in accumulators.items()}


def test_legs_are_scanned_once_for_count_and_once_for_join(rows_read):
    assert rows_read["trace_id entered_at src dst hours"] == 2 * 10


def test_overall_speed_does_not_rescan_totals(rows_read):
    assert rows_read["area src dst hour_of_day condition passages km hours"] == 8
