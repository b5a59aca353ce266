"""Tests that spatial jobs avoid unnecessary shuffles and oversized tasks."""

import re

import pytest

from gridlake.cleaning import weather
from gridlake.functions.rings import parse_rings
from gridlake.operators.crossings import self_crossing
from gridlake.plans.market import Market
from gridlake.runtime import tasks
from gridlake.runtime.storage import materialize
from tests.support import (
    assert_tables_equal,
    parse_datetime,
    make_df,
    get_executed_plan,
    get_plan_text,
    get_shuffle_types,
)


@pytest.fixture(scope="module")
def market(spark, awkward_dir):
    return Market(spark, awkward_dir)


def test_observations_are_repartitioned_before_deduplication_and_aggregation(market):
    for df in (
        market.observations,
        weather.aggregate_station_hours(market.temperatures),
    ):
        assert get_shuffle_types(df) == ["hash"]
        assert not re.search(
            "Sort|Aggregate", get_plan_text(df).partition("Exchange")[2]
        )


def test_find_self_intersections_shuffles_edges_once(spark):
    polygons = [
        (1, "POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))"),
        (2, "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"),
    ]
    rings_df = make_df(spark, "id int, wkt string", polygons).selectExpr(
        "id", f"{parse_rings('wkt')} AS rings"
    )
    self_intersecting_df = self_crossing(materialize(rings_df), "id")
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*ring_no",
                get_executed_plan(self_intersecting_df),
            )
        )
        == 1
    )
    assert_tables_equal(self_intersecting_df, [(1,)])


def test_observation_scan_limits_rows_per_task(market, rows_per_scan):
    raw_df = market.table("weather_obs")
    weather.current(raw_df)
    assert rows_per_scan(raw_df) <= tasks.ROWS_PER_SCAN < raw_df.count()
