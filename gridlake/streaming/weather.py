"""Aggregate the weather feed into sliding windows per region and reporting sessions per station."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlake.cleaning import weather
from gridlake.functions.market_time import day_of, floor_hour, hours
from gridlake.metrics.weather import (
    WINDOW_HOURS,
    WINDOW_SLIDE_HOURS,
    assign_sliding_windows,
    summarise_windows,
)
from gridlake.operators.selection import days_in
from gridlake.operators.sequences import merge_spans
from gridlake.runtime.storage import materialize
from gridlake.runtime.tasks import run_concurrently
from gridlake.sources.inputs import SCHEMAS
from gridlake.sources.lakehouse import Lakehouse, Table
from gridlake.streaming import batches

ALLOWED_LATENESS_HOURS = 24
# A longer gap between a station's observations counts as an outage.
SESSION_GAP_MINUTES = 90

LATE_ROWS = Table(
    "silver",
    "station_weather_late",
    "Feed rows that came too long after their observation to count in the weather windows.",
    SCHEMAS["weather_obs"],
)

ON_TIME_ROWS = Table(
    "silver",
    "station_weather_on_time",
    "The newest on-time delivery of every observation, with its values as sent.",
    f"{SCHEMAS['weather_obs']}, market_time timestamp_ntz",
    dated_by="market_time",
    key=weather.KEY,
    precedence=weather.PRECEDENCE,
)

WINDOWS = Table(
    "gold",
    "region_window_weather",
    "Each region's weather in six-hour windows that start every three hours.",
    """network_region string COMMENT 'Market region',
    window_start timestamp_ntz COMMENT 'Start of the window in market time, UTC+10',
    observations bigint COMMENT 'Observations in the window',
    stations bigint COMMENT 'Stations that made them',
    mean_temp_c double COMMENT 'Their mean temperature',
    max_temp_c double COMMENT 'Their highest temperature',
    mean_irradiance_wm2 double COMMENT 'Their mean sunshine'""",
    dated_by="window_start",
    key=("window_start", "network_region"),
)

REPORTS = Table(
    "silver",
    "station_reports",
    "How many times each batch of the feed delivered each observation of each station.",
    "station_id bigint, observed_utc timestamp_ntz, deliveries bigint",
    dated_by="observed_utc",
)

DAILY_SESSIONS = Table(
    "silver",
    "station_day_spells",
    "Each station's unbroken reporting spells, cut at UTC midnight.",
    """station_id bigint, utc_day date, first_observed_utc timestamp_ntz,
    last_observed_utc timestamp_ntz, observations bigint, deliveries bigint""",
    dated_by="utc_day",
    key=("utc_day", "station_id", "first_observed_utc"),
)


def start_windows(
    lake: Lakehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep `WINDOWS` up to date. A window is written on its first observation and updated as more arrive.

    Lateness is based on each row's `observed_utc` and `received_utc` rather than a watermark, so the
    result doesn't depend on batch boundaries.
    """
    return batches.start(
        feed, lake, "weather_windows", partial(update_windows, lake), every
    )


def update_windows(lake: Lakehouse, rows: DataFrame, load_id: str) -> None:
    is_late = F.col("received_utc") > F.col("observed_utc") + hours(
        ALLOWED_LATENESS_HOURS
    )
    on_time = materialize(
        weather.with_market_time(weather.get_latest_observations(rows.filter(~is_late)))
    )
    days, *_ = run_concurrently(
        lake.spark,
        [
            partial(days_in, on_time, "market_time"),
            partial(lake.write_load, ON_TIME_ROWS, on_time, load_id),
            partial(lake.write_load, LATE_ROWS, rows.filter(is_late), load_id),
        ],
    )
    # A correction can move an observation to another region, so recompute the regions of all its versions.
    versions = lake.history(ON_TIME_ROWS, days).join(
        on_time, list(weather.KEY), "left_semi"
    )
    affected_windows = materialize(
        assign_sliding_windows(versions).select(*WINDOWS.key).distinct()
    )
    slide_starts = [
        F.col("window_start") + hours(offset)
        for offset in range(0, WINDOW_HOURS, WINDOW_SLIDE_HOURS)
    ]
    affected_slides = affected_windows.select(
        F.explode(F.array(*slide_starts)).alias("step")
    ).distinct()

    def filter_to_affected_times(df: DataFrame) -> DataFrame:
        return df.join(
            affected_slides,
            floor_hour("market_time", WINDOW_SLIDE_HOURS) == F.col("step"),
            "left_semi",
        )

    def filter_to_affected_windows(windowed: DataFrame) -> DataFrame:
        return windowed.join(affected_windows, list(WINDOWS.key), "left_semi")

    # An affected window can start on the previous day or end on the next day.
    days_to_read = {
        day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)
    }
    observations = weather.nullify_out_of_range(
        lake.read(ON_TIME_ROWS, days_to_read, filter_to_affected_times)
    )
    recomputed = summarise_windows(
        filter_to_affected_windows(assign_sliding_windows(observations))
    )
    lake.replace_rows(
        WINDOWS,
        lake.read(WINDOWS, days_to_read, filter_to_affected_windows),
        recomputed,
    )


def start_spells(
    lake: Lakehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep `DAILY_SESSIONS` up to date. Late rows are included and can fill a gap between sessions."""
    return batches.start(
        feed, lake, "station_spells", partial(update_spells, lake), every
    )


def update_spells(lake: Lakehouse, rows: DataFrame, load_id: str) -> None:
    station_day_key = ["station_id", "utc_day"]
    utc_day = day_of("observed_utc").alias("utc_day")
    delivery_counts = rows.groupBy("station_id", "observed_utc").agg(
        F.count("*").alias("deliveries")
    )
    affected_station_days, _ = run_concurrently(
        lake.spark,
        [
            partial(materialize, rows.select("station_id", utc_day).distinct()),
            partial(lake.write_load, REPORTS, delivery_counts, load_id),
        ],
    )

    def filter_to_affected_days(df: DataFrame) -> DataFrame:
        return df.join(affected_station_days, station_day_key, "left_semi")

    days = days_in(affected_station_days, "utc_day")
    observation_spans = (
        filter_to_affected_days(lake.read(REPORTS, days).select("*", utc_day))
        .groupBy(*station_day_key, F.col("observed_utc").alias("first_observed_utc"))
        .agg(F.sum("deliveries").alias("deliveries"))
        .selectExpr("*", "first_observed_utc AS last_observed_utc", "1 AS observations")
    )
    recomputed = _merge_sessions(observation_spans, station_day_key)
    lake.replace_rows(
        DAILY_SESSIONS,
        lake.read(DAILY_SESSIONS, days, filter_to_affected_days),
        recomputed,
    )


def get_reporting_sessions(lake: Lakehouse) -> DataFrame:
    """Return each station's reporting sessions to date, merged across day boundaries."""
    return _merge_sessions(lake.read(DAILY_SESSIONS), ["station_id"])


def _merge_sessions(spans: DataFrame, keys: list[str]) -> DataFrame:
    return merge_spans(
        spans,
        keys,
        "first_observed_utc",
        "last_observed_utc",
        F.sum("observations").alias("observations"),
        F.sum("deliveries").alias("deliveries"),
        slack=F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"),
    )
