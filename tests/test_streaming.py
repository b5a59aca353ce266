"""Streaming tests: each delivery crashes after its final write, so the restart replays the micro-batch."""

import os
import shutil
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridlake.audit import files
from gridlake.jobs import bronze, tables
from gridlake.sources.datasets import DEMAND, POWER
from gridlake.sources.inputs import read_feed
from gridlake.sources.lakehouse import Lakehouse
from gridlake.streaming import batches, pairs, readings, weather
from gridlake.streaming.landing import start_loading
from tests.support import parse_datetime, make_df, write_file, collect_sorted_rows

NOON = "2025-01-31T12:00:00"
LANDED_AT = parse_datetime("2025-02-01")


def minutes_after_landing(minutes: float):
    return LANDED_AT + timedelta(minutes=minutes)


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Run a stream twice, failing the first run before it commits its checkpoint."""
    original_start = batches.start

    def start_failing_stream(stream, lake, name, step, every=None):
        def process_batch_then_fail(batch_df, load_id):
            step(batch_df, load_id)
            raise OSError("made-up crash")

        return original_start(stream, lake, name, process_batch_then_fail, every)

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(batches, "start", start_failing_stream)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def deliver(spark, tmp_path, run_with_a_crash):
    """Append rows to the named feeds, then run the stream over them with a crash and restart."""

    def run(start_query, **feeds):
        for name, rows in feeds.items():
            make_df(spark, name, rows).write.parquet(str(tmp_path / name), "append")
        run_with_a_crash(
            partial(
                start_query,
                *(read_feed(spark, str(tmp_path / name), name) for name in feeds),
            )
        )

    return run


def test_each_landed_file_is_loaded_once_preserving_duplicate_rows(
    lake, landing, tmp_path, run_with_a_crash
):
    write_file(
        tmp_path,
        "a/demand_region_1.csv",
        DEMAND.header,
        "t,R1,1,2",
        "t,R1,1,2",
        " ",
        DEMAND.header,
    )
    run_with_a_crash(partial(start_loading, lake, landing))
    write_file(
        tmp_path, "b/power_region_fueltech_1.csv", POWER.header, 't,"R,1",wind,3'
    )
    write_file(tmp_path, "b/demand_region_2.csv", POWER.header, "t,R1,wind,3")
    run_with_a_crash(partial(start_loading, lake, landing))
    assert collect_sorted_rows(lake.read(tables.RAW[DEMAND]), "interval_text") == [
        ("interval",),
        ("t",),
        ("t",),
    ]
    assert collect_sorted_rows(
        lake.read(tables.RAW[POWER]), "network_region", "power"
    ) == [("R,1", 3.0)]
    assert collect_sorted_rows(lake.read(tables.REFUSED_FILES), "file_path") == [
        ("b/demand_region_2.csv",)
    ]


def test_batch_stream_and_audit_agree_on_edge_case_files(
    spark, lake, landing, tmp_path
):
    # Synthetic files, each covering one edge case.
    write_file(
        tmp_path, "demand_region_marked.csv", f"\ufeff{DEMAND.header}", "t,marked,1,2"
    )
    write_file(
        tmp_path, "demand_region_wide.csv", DEMAND.header, "t,wide,1,2" + ",x" * 300_000
    )
    write_file(tmp_path, "demand_region_spaced.csv", DEMAND.header, 't,"R4" ,1,2')
    write_file(
        tmp_path,
        "demand_region_drifted.csv",
        "interval,network_region,demand",
        't,"R4" ,1',
    )
    start_loading(lake, landing).awaitTermination()
    write_file(
        tmp_path,
        "a/_old/.deep/demand_region_1.csv",
        DEMAND.header,
        "t,old,1,2",
        landed="2001-01-01 00:00",
    )
    start_loading(lake, landing).awaitTermination()

    expected = [('"R4" ', 1.0), ("old", 1.0), ("wide", 1.0)]
    assert (
        collect_sorted_rows(lake.read(tables.RAW[DEMAND]), "network_region", "demand")
        == expected
    )
    assert (
        collect_sorted_rows(landing.rows(DEMAND), "network_region", "demand")
        == expected
    )
    lines_df = landing.numbered_lines()
    drifted_df = files.detect_schema_drift(lines_df).filter("header_state != 'ok'")
    assert collect_sorted_rows(drifted_df, "file_path") == collect_sorted_rows(
        lake.read(tables.REFUSED_FILES), "file_path"
    )
    assert collect_sorted_rows(
        files.recover_drifted_rows(lines_df), "network_region"
    ) == [('"R4" ',)]
    counts_df = files.reconcile_row_counts(
        lines_df, {DEMAND: lake.read(tables.RAW[DEMAND])}
    )
    assert collect_sorted_rows(counts_df.groupBy("status").count()) == [
        ("match", 3),
        ("not_loaded", 2),
    ]


def test_stream_after_full_load_ingests_only_appended_rows(lake, landing, tmp_path):
    write_file(tmp_path, "power_region_fueltech_1.csv", POWER.header, "t,R1,wind,3")
    write_file(tmp_path, "demand_region_1.csv", DEMAND.header, "t,R1,1,2")
    bronze.load_full(lake, landing)
    write_file(
        tmp_path,
        "demand_region_1.csv",
        DEMAND.header,
        "t,R1,1,2",
        "t,R1,1,2",
        "u,R1,1,2",
    )
    start_loading(lake, landing).awaitTermination()
    assert collect_sorted_rows(lake.read(tables.RAW[DEMAND]), "interval_text") == [
        ("t",),
        ("t",),
        ("u",),
    ]
    assert lake.read(tables.RAW[POWER]).count() == 1


def test_demand_streams_share_a_lakehouse_and_ingest_files_of_any_age(
    spark, lake, tmp_path
):
    read_demand_feed = partial(read_feed, spark, str(tmp_path), "demand_readings")
    initial_rows = [
        (NOON, "R1", 1.0, 9.0, "f", LANDED_AT),
        ("n/a", "R1", 1.0, 9.0, "f", LANDED_AT),
    ]
    make_df(spark, "demand_readings", initial_rows).write.parquet(
        str(tmp_path), "append"
    )
    readings.start_cleaning(lake, DEMAND, read_demand_feed()).awaitTermination()
    initial_files = set(tmp_path.iterdir())
    make_df(
        spark, "demand_readings", [(NOON, "R2", 2.0, 9.0, "f", LANDED_AT)]
    ).write.parquet(str(tmp_path), "append")
    for path in set(tmp_path.iterdir()) - initial_files:
        os.utime(path, (parse_datetime("2001-01-01").timestamp(),) * 2)
    readings.start_cleaning(lake, DEMAND, read_demand_feed()).awaitTermination()
    second_load_df = lake.read_load(
        tables.CLEANED[DEMAND], max(lake.loads(tables.CLEANED[DEMAND]))
    )
    assert collect_sorted_rows(second_load_df, "network_region") == [("R2",)]

    readings.start_lowest_readings(lake, read_demand_feed()).awaitTermination()
    for table in (tables.CLEANED[DEMAND], readings.LOWEST_READINGS):
        assert collect_sorted_rows(lake.read(table), "network_region", "demand_mw") == [
            ("R1", 1.0),
            ("R2", 2.0),
        ]
    assert lake.read(tables.QUARANTINE[DEMAND]).count() == 1


def test_restart_recovers_all_rows_after_modified_partitions_are_deleted(
    spark, lake, tmp_path, monkeypatch
):
    root = Path(lake.root.removeprefix("file:"))
    original_update = readings.update_lowest_readings

    def fail_between_delete_and_rename(*args):
        files_before = set(root.rglob("*.parquet"))
        original_update(*args)
        for partition in {
            path.parent for path in files_before ^ set(root.rglob("*.parquet"))
        }:
            shutil.rmtree(partition)
        raise OSError("made-up crash")

    def run(target_lake: Lakehouse, *regions: str):
        rows = [(NOON, region, 1.0, 9.0, "f", LANDED_AT) for region in regions]
        make_df(spark, "demand_readings", rows).write.parquet(str(tmp_path), "append")
        readings.start_lowest_readings(
            target_lake, read_feed(spark, str(tmp_path), "demand_readings")
        ).awaitTermination()

    run(lake, "R1")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(
            readings, "update_lowest_readings", fail_between_delete_and_rename
        )
        run(lake, "R2")
    restarted_lake = Lakehouse(spark, lake.root, f"other_{lake.prefix}")
    run(restarted_lake)
    for table in (tables.CLEANED[DEMAND], readings.LOWEST_READINGS):
        assert collect_sorted_rows(restarted_lake.read(table), "network_region") == [
            ("R1",),
            ("R2",),
        ]


def test_keeps_latest_landed_version_regardless_of_arrival_order(lake, deliver):
    start_query = partial(readings.start_cleaning, lake, POWER)
    invalid_row = ("n/a", "R1", "wind", 1.0, "f", LANDED_AT)
    deliver(
        start_query,
        power_readings=[
            (NOON, "R1", "wind", None, "f", minutes_after_landing(5)),
            invalid_row,
        ],
    )
    deliver(
        start_query,
        power_readings=[
            (NOON, "R1", fuel, 7.0, "f", LANDED_AT) for fuel in ("wind", "hydro")
        ]
        + [invalid_row],
    )
    assert collect_sorted_rows(
        lake.read(tables.CLEANED[POWER]), "fueltech", "power_mw"
    ) == [("hydro", 7.0), ("wind", None)]
    assert lake.read(tables.QUARANTINE[POWER]).count() == 2


def test_revision_can_increase_or_remove_minimum_demand(lake, deliver):
    start_query = partial(readings.start_lowest_readings, lake)
    initial_rows = [
        (NOON, "R1", 1.0),
        ("2025-01-31T15:55:00", "R1", 6.0),
        (NOON, "R2", 1.0),
    ]
    deliver(
        start_query,
        demand_readings=[(*row, 10.0, "f", LANDED_AT) for row in initial_rows],
    )
    assert (
        collect_sorted_rows(lake.read(readings.LOWEST_READINGS), "demand_mw", "alert")
        == [(1.0, True)] * 2
    )
    deliver(
        start_query,
        demand_readings=[
            (NOON, *row, 10.0, "f", minutes_after_landing(1))
            for row in (("R1", 8.0), ("R2", None))
        ],
    )
    minimum_rows = collect_sorted_rows(
        lake.read(readings.LOWEST_READINGS),
        "network_region",
        "readings",
        "min_time",
        "alert",
    )
    assert minimum_rows == [("R1", 2, parse_datetime("2025-01-31 15:55"), False)]


def test_stream_join_emits_each_pair_once_despite_late_arrivals(lake, deliver):
    start_query = partial(pairs.start_pairing, lake)
    rooftop_row = (NOON, "R1", "solar_rooftop", 3.0, "f", LANDED_AT)
    demand_rows = [
        ("2025-01-31T02:00:00Z", "R1", 1.0, 5.0, "g", minutes_after_landing(offset))
        for offset in (-10, 10, 10.01)
    ]
    deliver(start_query, power_readings=[rooftop_row], demand_readings=demand_rows[:1])
    deliver(start_query, power_readings=[rooftop_row], demand_readings=demand_rows)
    joined_rows = collect_sorted_rows(
        lake.read(pairs.PAIRS), "demand_landed_utc", "rooftop_mw", "suppression_mw"
    )
    assert joined_rows == [
        (minutes_after_landing(-10), 3.0, 4.0),
        (minutes_after_landing(10), 3.0, 4.0),
    ]


def make_observation_row(
    observed_at: str, delay_hours: float, temp_c: float = 20.0, region: str = "R1"
) -> tuple:
    return (
        1,
        parse_datetime(observed_at),
        parse_datetime(observed_at) + timedelta(hours=delay_hours),
        temp_c,
        None,
        None,
        region,
        None,
        None,
    )


def test_correction_moves_observation_between_windows_at_month_boundary(lake, deliver):
    start_query = partial(weather.start_windows, lake)
    month_end = "2025-01-31 13:00"
    next_month_start = "2025-01-31 14:00"
    deliver(
        start_query,
        weather_obs=[
            make_observation_row(month_end, 1, 10.0),
            make_observation_row(next_month_start, 1, 30.0),
        ],
    )
    deliver(
        start_query,
        weather_obs=[
            make_observation_row(month_end, 24, 12.0, "R2"),
            make_observation_row(next_month_start, 24.01, 50.0),
        ],
    )
    assert collect_sorted_rows(
        lake.read(weather.WINDOWS), "network_region", "window_start", "mean_temp_c"
    ) == [
        ("R1", parse_datetime("2025-01-31 21:00"), 30.0),
        ("R1", parse_datetime("2025-02-01 00:00"), 30.0),
        ("R2", parse_datetime("2025-01-31 18:00"), 12.0),
        ("R2", parse_datetime("2025-01-31 21:00"), 12.0),
    ]
    assert collect_sorted_rows(lake.read(weather.LATE_ROWS), "temp_c") == [(50.0,)]


def test_late_row_merges_sessions_without_double_counting_deliveries(lake, deliver):
    start_query = partial(weather.start_spells, lake)
    first = "2025-01-31 22:30"
    middle = "2025-02-01 00:00"
    last = "2025-02-01 01:30"
    deliver(
        start_query,
        weather_obs=[make_observation_row(first, 0), make_observation_row(last, 0)],
    )
    assert weather.get_reporting_sessions(lake).count() == 2
    deliver(
        start_query,
        weather_obs=[
            make_observation_row(middle, 900),
            make_observation_row(last, 900),
        ],
    )
    assert collect_sorted_rows(weather.get_reporting_sessions(lake)) == [
        (1, parse_datetime(first), parse_datetime(last), 3, 4)
    ]
