"""Tests for the column functions that handle market time, CSV fields and file names."""

import pytest
from pyspark.sql import functions as F

from gridlake.functions import market_time
from gridlake.functions.csv_fields import split_fields, to_number
from gridlake.functions.geo import great_circle_km
from gridlake.functions.values import finite
from gridlake.sources.datasets import dataset_of
from tests.support import INFINITY, NAN, parse_datetime, make_df

# This local time falls in a daylight saving gap, so it does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = parse_datetime("2024-03-10 02:30:15")


def apply_column_function(spark, function, values, value_type="string") -> list:
    df = make_df(spark, f"position int, value {value_type}", enumerate(values))
    return [
        row[1] for row in sorted(df.select("position", function("value")).collect())
    ]


def test_parse_interval_converts_utc_offsets_to_market_time(spark):
    timestamps = [
        "2024-03-10T02:30:15",
        "2024-03-10T02:30:15+10:00",
        "2024-03-09T16:30:15Z",
        "2024-03-10T02:00:15+09:30",
        "2024-03-09T16:00:15-00:30",
        "2024-03-08T22:30:15-18:00",
    ]
    assert set(
        apply_column_function(spark, market_time.parse_interval, timestamps)
    ) == {DST_GAP_TIMESTAMP}


def test_parse_interval_returns_null_for_invalid_timestamps(spark):
    invalid_timestamps = [
        None,
        "",
        "2025-02-29T00:00:00",
        "0000-01-01T00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01T10:00:60",
        "2025-01-01 10:00:00",
        "2025-01-01T10:00",
        "2025-01-01T10:00:00\n",
        "2025-01-01T10:00:00+1000",
        "2025-01-01T10:00:00+18:01",
        "2025-01-01T10:00:00+09:60",
    ]
    assert set(
        apply_column_function(spark, market_time.parse_interval, invalid_timestamps)
    ) == {None}


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (market_time.format_interval, "2024-03-10T02:30:15+10:00"),
        (market_time.run_stamp, "20240310_023015"),
        (market_time.date_stamp, "20240310"),
        (market_time.floor_hour, parse_datetime("2024-03-10 02:00")),
        (
            lambda time: market_time.floor_hour(time, every=3),
            parse_datetime("2024-03-10 00:00"),
        ),
        (market_time.market_to_utc, parse_datetime("2024-03-09 16:30:15")),
        (market_time.is_weekend, True),
    ],
)
def test_market_time_functions_ignore_session_time_zone(spark, function, expected):
    assert apply_column_function(
        spark, function, [DST_GAP_TIMESTAMP], "timestamp_ntz"
    ) == [expected]


def test_floor_hour_rounds_down_before_unix_epoch(spark):
    floored = apply_column_function(
        spark,
        market_time.floor_hour,
        [parse_datetime("1969-12-31 23:59:59")],
        "timestamp_ntz",
    )
    assert floored == [parse_datetime("1969-12-31 23:00")]


def test_trailing_window_ends_on_last_full_market_hour(spark):
    def get_window_bounds(now):
        return F.array(*market_time.trailing_window(now, 7))

    bounds = apply_column_function(
        spark,
        get_window_bounds,
        [parse_datetime("2025-06-30 14:47:23")],
        "timestamp_ntz",
    )
    assert bounds == [
        [parse_datetime("2025-06-24 00:00"), parse_datetime("2025-07-01 00:00")]
    ]


def test_invalid_windows_raise_value_error(spark):
    with pytest.raises(ValueError, match="one day"):
        market_time.trailing_window("now", 0)
    with pytest.raises(ValueError, match="forward"):
        market_time.in_hours("time", (15, 10))


def test_fields_split_at_commas_outside_quotes(spark):
    cases = {
        "": [""],
        "a,,b,": ["a", "", "b", ""],
        ',"a,b", c': ["", "a,b", " c"],
        '"say ""hi""",""': ['say "hi"', ""],
        'a,"cut, short': ["a", "cut, short"],
        'in"side,x': ['in"side', "x"],
    }
    assert apply_column_function(spark, split_fields, cases) == list(cases.values())


def test_to_number_parses_only_finite_decimals(spark):
    valid_cases = {"1": 1.0, "-1.5": -1.5, "+.5": 0.5, "2.": 2.0, "1E-2": 0.01}
    invalid_inputs = [
        "",
        "nan",
        "Infinity",
        "1d",
        " 1",
        "1,5",
        "0x1",
        ".",
        "1e",
        "1e999",
    ]
    assert apply_column_function(spark, to_number, [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [NAN, INFINITY, -INFINITY, None, -2.0]
    assert apply_column_function(spark, finite, values, "double") == [
        None,
        None,
        None,
        None,
        -2.0,
    ]


def test_dataset_is_inferred_from_file_basename(spark):
    cases = {
        "power_region_fueltech_.csv": "power",
        "a/b/demand_region_1.csv": "demand",
        "a/demand_region_1.csv.tmp": None,
        "demand_region_1/notes.csv": None,
        "old_demand_region_1.csv": None,
    }
    assert apply_column_function(spark, dataset_of, cases) == list(cases.values())


def test_great_circle_distance_across_antimeridian(spark):
    points_df = make_df(spark, "a double, b double, lat double", [(179.5, -179.5, 0.0)])
    assert points_df.select(great_circle_km("a", "lat", "b", "lat")).first()[
        0
    ] == pytest.approx(111.19493)
