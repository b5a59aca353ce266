"""End-to-end tests of load and streaming jobs on full sample tables, checked against reference parsing and batch results."""

import csv
import os
import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridlake.cleaning import readings, weather
from gridlake.jobs import bronze, refresh, silver, tables
from gridlake.metrics import minimum_demand
from gridlake.metrics.weather import assign_sliding_windows, summarise_windows
from gridlake.plans.market import Market
from gridlake.plans.statements import prepend_ctes
from gridlake.sources.datasets import DATASETS, DEMAND, POWER
from gridlake.sources.inputs import read_feed
from gridlake.sources.lakehouse import Lakehouse
from gridlake.sources.landing import LandingFolder
from gridlake.streaming import pairs
from gridlake.streaming import readings as reading_streams
from gridlake.streaming import weather as weather_streams
from gridlake.streaming.landing import start_loading
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    make_df,
    write_file,
    started,
)


class EndToEndScenarios:
    """Each public method runs a job in a new lakehouse and produces (actual, expected) table pairs."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self._spark, self._folder = spark, folder
        self._market = Market(spark, data_dir)
        self._lake = Lakehouse.temporary(spark)
        self._plain = connect_duckdb(data_dir)
        self._landing = LandingFolder(spark, folder)
        self._files = self._plain.sql(
            """SELECT file_path, max(landed_utc), list(coalesce(line_text, '') ORDER BY line_no)
            FROM landed_lines WHERE line_no > 0 GROUP BY file_path ORDER BY hash(file_path)"""
        ).fetchall()

    def _land(self, file_slice: slice = slice(None)) -> LandingFolder:
        for path, landed_at, lines in self._files[file_slice]:
            write_file(self._folder, path, *lines, landed=landed_at.isoformat())
        return self._landing

    def _landed_rows(self, dataset):
        rows = []
        num_text_columns = len(dataset.text_columns)
        for path, landed_at, (header, *lines) in self._files:
            if (
                Path(path).match(f"{dataset.file_prefix}_*.csv")
                and header == dataset.header
            ):
                for fields in (
                    next(csv.reader([line])) + [""] * 4
                    for line in lines
                    if line.strip()
                ):
                    numeric_matches = [
                        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", field)
                        for field in fields[num_text_columns:4]
                    ]
                    values = [field or None for field in fields[:num_text_columns]] + [
                        match and float(match[0]) for match in numeric_matches
                    ]
                    rows.append((*values, path, landed_at))
        return make_df(self._spark, f"{dataset.name}_readings", rows)

    def _feed(self, start_query, *feed_names: str) -> None:
        for batch_index in range(2):
            for name in feed_names:
                source_df = self._market.table(name)
                batch_df = source_df.filter(
                    F.pmod(F.hash(*source_df.columns), F.lit(2)) == batch_index
                )
                batch_df.write.parquet(f"{self._folder}/{name}", "append")
            start_query(
                *(
                    read_feed(self._spark, f"{self._folder}/{name}", name)
                    for name in feed_names
                )
            ).awaitTermination()

    def _stored(self, table, expected_df):
        stored_df = self._lake.read(table).drop("versions")
        return stored_df, expected_df.select(*stored_df.columns)

    def _sql(self, statement: str):
        return self._plain.sql(prepend_ctes(statement)).to_arrow_table()

    def full_load_twice(self):
        for _ in range(2):
            bronze.load_full(self._lake, self._land())
        return [
            self._stored(tables.RAW[dataset], self._landed_rows(dataset))
            for dataset in DATASETS
        ]

    def incremental_load(self):
        self._lake.overwrite(
            tables.RAW[DEMAND],
            self._landed_rows(DEMAND).distinct().filter("hash(*) % 2 = 0"),
        )
        bronze.load_new(self._lake, self._land())
        return [
            self._stored(tables.RAW[dataset], self._landed_rows(dataset).distinct())
            for dataset in DATASETS
        ]

    def watched_folder(self):
        for batch_index in range(2):
            start_loading(
                self._lake, self._land(slice(batch_index, None, 2))
            ).awaitTermination()
        return [
            self._stored(tables.RAW[dataset], self._landed_rows(dataset))
            for dataset in DATASETS
        ]

    def upsert(self):
        raw_df = self._market.raw(DEMAND)
        batch_df = self._landed_rows(DEMAND)
        silver.build_readings(self._lake, DEMAND, raw_df)
        silver.upsert_readings(self._lake, DEMAND, batch_df)
        yield self._stored(
            tables.CLEANED[DEMAND], readings.current(raw_df.union(batch_df), DEMAND)
        )

    def two_refreshes(self):
        for batch_index in range(2):
            refresh.refresh(self._lake, self._land(slice(batch_index, None, 2)))
        power_df, demand_df = (
            readings.aggregate_hourly(
                readings.current(self._landed_rows(dataset), dataset), dataset
            )
            for dataset in DATASETS
        )
        expected_df = minimum_demand.with_conditions(
            demand_df, power_df, self._market.region_weather.limit(0)
        )
        yield self._stored(tables.MINIMUM_DEMAND, expected_df)

    def power_feed(self):
        self._feed(
            partial(reading_streams.start_cleaning, self._lake, POWER), "power_readings"
        )
        yield self._stored(tables.CLEANED[POWER], self._market.current(POWER))
        yield self._stored(
            tables.QUARANTINE[POWER], readings.unusable(self._market.raw(POWER), POWER)
        )

    def demand_feed(self):
        self._feed(
            partial(reading_streams.start_lowest_readings, self._lake),
            "demand_readings",
        )
        expected_df = minimum_demand.lowest_readings(self._market.current(DEMAND))
        yield self._stored(reading_streams.LOWEST_READINGS, expected_df)

    def paired_feeds(self):
        self._feed(
            partial(pairs.start_pairing, self._lake),
            "power_readings",
            "demand_readings",
        )
        yield self._lake.read(pairs.PAIRS), self._sql(
            """SELECT network_region, market_time, p.landed_utc AS power_landed_utc, d.landed_utc AS demand_landed_utc,
                power_mw AS rooftop_mw, demand_mw, demand_gross_mw - demand_mw AS suppression_mw
            FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM usable_power WHERE fueltech = 'solar_rooftop') AS p
            JOIN (SELECT DISTINCT * EXCLUDE (source_file) FROM usable_demand) AS d USING (network_region, market_time)
            WHERE abs(epoch(p.landed_utc - d.landed_utc)) <= 600"""
        )

    def weather_windows(self):
        self._feed(partial(weather_streams.start_windows, self._lake), "weather_obs")
        on_time_df = self._market.table("weather_obs").filter(
            "received_utc <= observed_utc + INTERVAL 24 HOURS"
        )
        yield self._stored(
            weather_streams.WINDOWS,
            summarise_windows(assign_sliding_windows(weather.current(on_time_df))),
        )

    def station_spells(self):
        self._feed(partial(weather_streams.start_spells, self._lake), "weather_obs")
        yield weather_streams.get_reporting_sessions(self._lake), self._sql(
            """SELECT station_id, min(observed_utc) AS first_observed_utc, max(observed_utc) AS last_observed_utc,
                count(DISTINCT observed_utc) AS observations, count(*) AS deliveries
            FROM (
                SELECT *, count(*) FILTER (silence > 5400) OVER (PARTITION BY station_id ORDER BY observed_utc) AS spell
                FROM (
                    SELECT *, epoch(observed_utc - lag(observed_utc) OVER in_time) AS silence
                    FROM weather_obs
                    WINDOW in_time AS (PARTITION BY station_id ORDER BY observed_utc)
                )
            )
            GROUP BY station_id, spell"""
        )


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, request):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    root = tmp_path_factory.mktemp("runs")

    def run_scenario(name: str) -> None:
        for actual, expected in getattr(
            EndToEndScenarios(spark, data_dir, root / name), name
        )():
            assert not actual.isEmpty()
            assert_tables_equal(actual, expected)

    with started(request, run_scenario) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", [name for name in vars(EndToEndScenarios) if not name.startswith("_")]
)
def test_stored_tables_match_expected_rows(name, outcomes):
    outcomes[name].result()
