"""Tests for empty input: a single batch, or an entire data directory, may have no rows."""

import pytest

from kerbline.errors import InputError
from kerbline.learning.travel_time import fit_travel_time
from kerbline.operators.features import ENRICHED_COLUMNS
from kerbline.plans import quality, rejections, routes, travel, weather
from kerbline.plans.inputs import read_cleaned_trips
from tests.support import assert_rows_equal, write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "job",
    [
        quality.inspect_trips,
        travel.route_travel_times,
        weather.export_city_weather,
        weather.flatten_weather_payloads,
        routes.plan_routes,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert_rows_equal(job(spark, empty_dir), [])


def test_counts_per_column_are_zero(spark, empty_dir):
    expected = ((name, 0, 0) for name in ENRICHED_COLUMNS)
    assert_rows_equal(rejections.missing_after_joins(spark, empty_dir), expected)


def test_training_on_empty_input_raises(spark, empty_dir):
    with pytest.raises(InputError, match="no trips"):
        fit_travel_time(read_cleaned_trips(spark, empty_dir))
