"""Tests for the jobs that load, clean and publish tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridlake.cleaning import readings
from gridlake.jobs import bronze, refresh, repair, silver, tables
from gridlake.jobs.run_log import Run, append_run
from gridlake.metrics import coincidence, minimum_demand
from gridlake.operators.expectations import ExpectationFailed
from gridlake.plans.market import Market
from gridlake.runtime import storage
from gridlake.sources.datasets import DEMAND, POWER
from gridlake.sources.lakehouse import PERIODS, Lakehouse, Table
from gridlake.sources.landing import LandingFolder
from gridlake.spatial import solar_layer
from tests.support import (
    parse_datetime,
    make_df,
    parse_date,
    write_file,
    collect_sorted_rows,
)

DAILY_TABLE = Table(
    "gold",
    "day_value",
    "It's a test table.",
    "day date, value int",
    dated_by="day",
    key=("day",),
)


def get_logged_runs(lake: Lakehouse) -> list[tuple]:
    runs = collect_sorted_rows(
        lake.read(tables.RUN_LOG), "start_time", "rows_in", "rows_out", "status"
    )
    return [run[1:] for run in runs]


def make_daily_df(spark, **values: int):
    return make_df(
        spark,
        DAILY_TABLE.columns,
        [
            (parse_date(f"2025-{key[1:3]}-{key[3:]}"), value)
            for key, value in values.items()
        ],
    )


def test_table_keeps_rows_and_comment_after_failed_overwrite_and_reopen(spark, lake):
    lake.overwrite(DAILY_TABLE, make_daily_df(spark, d0101=1, d0201=2))
    lake.overwrite(DAILY_TABLE, make_daily_df(spark, d0201=3, d0301=4))
    with pytest.raises(Exception, match="disk full"):
        lake.overwrite(
            DAILY_TABLE,
            lake.read(DAILY_TABLE).withColumn(
                "value", F.raise_error("disk full").cast("int")
            ),
        )
    reopened = Lakehouse(spark, lake.root, f"other_{lake.prefix}")
    assert collect_sorted_rows(reopened.read(DAILY_TABLE), "value") == [(3,), (4,)]
    assert (
        spark.catalog.getTable(lake.name(DAILY_TABLE)).description
        == DAILY_TABLE.comment
    )


def list_parquet_files(lake: Lakehouse, layer: str = "") -> set[Path]:
    return set(Path(lake.root.removeprefix("file:"), layer).rglob("*.parquet"))


@pytest.mark.parametrize("period", PERIODS)
def test_replace_rows_only_appends_files_and_compaction_preserves_rows(spark, period):
    lake = Lakehouse.temporary(spark, period)
    lake.overwrite(
        DAILY_TABLE, make_daily_df(spark, d0101=1, d0201=2, d0202=3, d0301=4)
    )
    files_before = list_parquet_files(lake)
    lake.replace_rows(
        DAILY_TABLE,
        lake.read(DAILY_TABLE).filter("value IN (2, 4)"),
        make_daily_df(spark, d0201=0),
    )
    assert files_before < list_parquet_files(lake)
    assert (
        collect_sorted_rows(lake.read(DAILY_TABLE), "value")
        == collect_sorted_rows(spark.table(lake.name(DAILY_TABLE)), "value")
        == [(0,), (1,), (3,)]
    )
    lake.compact(DAILY_TABLE)
    reopened = Lakehouse(spark, lake.root, f"other_{lake.prefix}")
    assert (
        collect_sorted_rows(lake.read(DAILY_TABLE), "value")
        == collect_sorted_rows(reopened.read(DAILY_TABLE), "value")
        == [(0,), (1,), (3,)]
    )
    assert reopened.history(DAILY_TABLE).count() == 4


def test_overwrite_and_compaction_retain_files_and_report_superseded_folders(
    spark, lake, tmp_path
):
    lake = Lakehouse(spark, tmp_path / "a lake", f"kept_{lake.prefix}")
    lake.overwrite(DAILY_TABLE, make_daily_df(spark, d0101=1))
    initial_files = list_parquet_files(lake)
    assert lake.superseded(DAILY_TABLE) == []
    lake.overwrite(DAILY_TABLE, make_daily_df(spark, d0101=2, d0201=3))
    lake.write_load(DAILY_TABLE, make_daily_df(spark, d0201=4), "late")
    files_before = list_parquet_files(lake)
    lake.compact(DAILY_TABLE)
    assert initial_files < files_before < list_parquet_files(lake)

    reopened = Lakehouse(spark, lake.root, f"other_{lake.prefix}")
    superseded_folders = [
        Path(folder.removeprefix("file:"))
        for folder in reopened.superseded(DAILY_TABLE)
    ]
    active_files = [
        str(path)
        for path in list_parquet_files(lake)
        if not any(map(path.is_relative_to, superseded_folders))
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(*active_files), "value")
        == collect_sorted_rows(reopened.history(DAILY_TABLE), "value")
        == [(2,), (4,)]
    )

    lake.write_load(DAILY_TABLE, make_daily_df(spark, d0201=4, d0202=5), "late")
    assert collect_sorted_rows(
        Lakehouse(spark, lake.root, f"third_{lake.prefix}").read(DAILY_TABLE), "value"
    ) == [(2,), (4,), (5,)]


def test_uncommitted_overwrite_is_not_visible_to_readers(spark, lake, monkeypatch):
    lake.overwrite(DAILY_TABLE, make_daily_df(spark, d0101=1))
    original_make_folder = storage.make_folder
    monkeypatch.setattr(
        storage,
        "make_folder",
        lambda _, path: (
            1 / 0 if "_complete" in path else original_make_folder(spark, path)
        ),
    )
    with pytest.raises(ZeroDivisionError):
        lake.overwrite(DAILY_TABLE, make_daily_df(spark, d0102=2))
    assert collect_sorted_rows(
        Lakehouse(spark, lake.root, f"other_{lake.prefix}").read(DAILY_TABLE), "value"
    ) == [(1,)]


def test_lakehouse_persists_partition_period(spark):
    lake = Lakehouse.temporary(spark, "day")
    assert Lakehouse(spark, lake.root, lake.prefix).period == "day"
    with pytest.raises(ValueError, match="not by month"):
        Lakehouse(spark, lake.root, lake.prefix, "month")


def test_every_gold_column_has_a_comment(spark, lake):
    gold_tables = [
        table
        for table in vars(tables).values()
        if isinstance(table, Table) and table.layer == "gold"
    ]
    assert gold_tables
    for table in gold_tables:
        assert all(
            field.metadata.get("comment")
            for field in spark.table(lake.name(table)).schema
        )


def test_run_log_rejects_unknown_status(lake):
    with pytest.raises(ValueError, match="status"):
        append_run(
            lake,
            Run("job", parse_datetime("2025-01-01")),
            parse_datetime("2025-01-02"),
            "partial",
        )


def test_partial_load_failure_is_logged_and_rerun_adds_no_duplicates(
    lake, landing, tmp_path
):
    write_file(
        tmp_path,
        "a/power_region_fueltech_1.csv",
        f"{POWER.header}\r",
        "t,R1,wind,1\r",
        "",
        "t,R1,wind,n/a,MW",
    )
    write_file(
        tmp_path,
        "a/demand_region_swapped.csv",
        "interval,network_region,demand_gross,demand",
        "t,R1,9,7",
    )
    write_file(tmp_path, "a/demand_region_empty.csv")
    lake.overwrite(
        tables.RAW[DEMAND],
        make_df(lake.spark, "demand_readings", [("t", "old", 1.0, 1.0, "f", None)]),
    )
    with pytest.raises(ExpectationFailed, match="no demand rows"):
        bronze.load_full(lake, landing)
    assert collect_sorted_rows(lake.read(tables.RAW[DEMAND]), "network_region") == [
        ("old",)
    ]
    assert collect_sorted_rows(lake.read(tables.REFUSED_FILES), "file_path") == [
        ("a/demand_region_swapped.csv",)
    ]

    write_file(
        tmp_path,
        "b/demand_region_1.csv",
        DEMAND.header,
        "t,R1,7",
        landed="2024-03-10 02:30",
    )
    bronze.load_full(lake, landing)
    assert collect_sorted_rows(lake.read(tables.RAW[POWER]), "power") == [
        (None,),
        (1.0,),
    ]
    loaded_rows = collect_sorted_rows(lake.read(tables.RAW[DEMAND]))
    assert loaded_rows == [
        (
            "t",
            "R1",
            7.0,
            None,
            "b/demand_region_1.csv",
            parse_datetime("2024-03-10 02:30"),
        )
    ]
    assert get_logged_runs(lake) == [(2, 2, "failed"), (3, 3, "success")]
    assert lake.read(tables.REFUSED_FILES).count() == 1


def test_header_detection_and_line_numbering_work_across_file_splits(
    spark, landing, tmp_path
):
    write_file(tmp_path, "demand_region_good.csv", *[DEMAND.header] * 200)
    write_file(tmp_path, "demand_region_bad.csv", "", *[DEMAND.header] * 200)
    write_file(tmp_path, "power_region_fueltech_1.csv", *map(str, range(1, 900)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        assert collect_sorted_rows(
            landing.rows(DEMAND).groupBy("source_file").count()
        ) == [("demand_region_good.csv", 199)]
        lines_df = landing.numbered_lines().filter("file_path LIKE 'power%'")
        assert collect_sorted_rows(lines_df, "line_no", "line_text") == [
            (line_no, str(line_no)) for line_no in range(1, 900)
        ]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_incremental_load_appends_missing_rows_and_is_idempotent(
    lake, landing, tmp_path
):
    file_name = "demand_region_1.csv"
    existing_rows = [("t1", "", None, 2.0, file_name, parse_datetime("2020-01-01"))] * 2
    lake.overwrite(
        tables.RAW[DEMAND], make_df(lake.spark, "demand_readings", existing_rows)
    )
    write_file(tmp_path, file_name, DEMAND.header, "t1,,,2", "t2,R1,1,2", "t2,R1,1,2")
    bronze.load_new(lake, landing)
    bronze.load_new(lake, landing)
    write_file(
        tmp_path,
        file_name,
        DEMAND.header,
        "t1,,,2",
        "t2,R1,1,2",
        "t2,R1,1,2",
        landed="2030-01-01 00:00",
    )
    bronze.load_new(lake, landing)
    assert collect_sorted_rows(lake.read(tables.RAW[DEMAND]), "interval_text") == [
        ("t1",),
        ("t1",),
        ("t2",),
    ]
    assert get_logged_runs(lake) == [
        (3, 1, "success"),
        (0, 0, "success"),
        (3, 0, "success"),
    ]


def test_raw_row_count_reconciles_with_versions_and_quarantine(
    spark, lake, awkward_dir
):
    raw_df = Market(spark, awkward_dir).raw(POWER)
    silver.build_readings(lake, POWER, raw_df)
    version_count, cleaned_count = (
        lake.read(tables.CLEANED[POWER]).agg(F.sum("versions"), F.count("*")).first()
    )
    counts_by_reason = dict(
        collect_sorted_rows(
            lake.read(tables.QUARANTINE[POWER]).groupBy("reason").count()
        )
    )
    assert set(counts_by_reason) == {
        "unreadable_interval",
        "no_network_region",
        "no_fueltech",
    }
    assert get_logged_runs(lake) == [
        (version_count + sum(counts_by_reason.values()), cleaned_count, "success")
    ]


def test_upsert_ignores_stale_rows_and_is_idempotent(spark, lake):
    def make_raw_df(*rows):
        return make_df(
            spark,
            "demand_readings",
            [
                (
                    "2025-01-01T10:00:00",
                    region,
                    mw,
                    None,
                    "f",
                    parse_datetime(f"2025-02-0{day}"),
                )
                for region, mw, day in rows
            ],
        )

    silver.build_readings(
        lake,
        DEMAND,
        make_raw_df(
            ("stale", 1.0, 2), ("tie", 1.0, 2), ("same", 1.0, 2), ("nulled", 1.0, 2)
        ),
    )
    skipped_rows = [("stale", 9.0, 1), ("tie", 1.0, 2), ("", 1.0, 1)]
    batch_df = make_raw_df(
        *skipped_rows, ("same", 1.0, 3), ("nulled", None, 3), ("new", 5.0, 1)
    )
    outcomes = collect_sorted_rows(
        silver.upsert_readings(lake, DEMAND, batch_df), "network_region", "outcome"
    )
    assert outcomes == [
        ("new", "inserted"),
        ("nulled", "updated"),
        ("same", "confirmed"),
    ]
    stored_rows = collect_sorted_rows(lake.read(tables.CLEANED[DEMAND]))
    assert [row[3] for row in stored_rows] == [5.0, None, 1.0, 1.0, 1.0]

    assert silver.upsert_readings(lake, DEMAND, batch_df).isEmpty()
    assert collect_sorted_rows(lake.read(tables.CLEANED[DEMAND])) == stored_rows
    assert lake.read(tables.QUARANTINE[DEMAND]).count() == 1


def test_version_history_supports_point_in_time_reads(spark):
    raw_rows = [
        (
            "2025-01-01T10:00:00",
            "R1",
            float(day),
            None,
            "f",
            parse_datetime(f"2025-02-0{day}"),
        )
        for day in (2, 4)
    ]
    history_df = readings.build_version_history(
        make_df(spark, "demand_readings", raw_rows), DEMAND
    )
    snapshots = [
        collect_sorted_rows(
            readings.as_of(history_df, parse_datetime(f"2025-02-0{day}")), "demand_mw"
        )
        for day in (1, 2, 4)
    ]
    assert snapshots == [[], [(2.0,)], [(4.0,)]]


def write_demand_csv(folder: Path, file_number: int, *lines: str) -> Path:
    return write_file(
        folder,
        f"demand_region_{file_number}.csv",
        DEMAND.header,
        *lines,
        landed=f"2025-04-0{file_number} 00:00",
    )


def test_refresh_rerun_recovers_from_failure_between_layers(
    spark, lake, tmp_path, monkeypatch
):
    initial_lines = [f"2025-0{month}-01T11:00:00,R1,{month},9" for month in (1, 2, 3)]
    initial_folder = write_demand_csv(tmp_path / "first", 1, *initial_lines).parent
    revised_lines = [
        "2025-02-01T01:00:00Z,R1,,9",
        "2025-03-01T12:00:00,R1,-1,9",
        "x,R1",
    ]
    revised_folder = write_demand_csv(tmp_path / "second", 2, *revised_lines).parent
    refresh.refresh(lake, LandingFolder(spark, initial_folder))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(minimum_demand, "with_conditions", lambda *_: 1 / 0)
        refresh.refresh(lake, LandingFolder(spark, revised_folder))
    affected_days_df = refresh.refresh(lake, LandingFolder(spark, revised_folder))

    assert collect_sorted_rows(affected_days_df, "market_day") == [
        (parse_date("2025-02-01"),),
        (parse_date("2025-03-01"),),
    ]
    minimums = collect_sorted_rows(
        lake.read(tables.MINIMUM_DEMAND), "market_day", "min_hour", "demand_mw"
    )
    assert minimums == [
        (parse_date("2025-01-01"), 11, 1.0),
        (parse_date("2025-03-01"), 12, -1.0),
    ]
    assert [
        lake.read(table_by_dataset[DEMAND]).count()
        for table_by_dataset in (tables.RAW, tables.QUARANTINE)
    ] == [6, 1]
    assert [status for *_, status in get_logged_runs(lake)] == [
        "success",
        "failed",
        "success",
    ]

    files_before = list_parquet_files(lake)
    assert refresh.refresh(lake, LandingFolder(spark, revised_folder)).isEmpty()
    assert [path.parts[-4] for path in list_parquet_files(lake) ^ files_before] == [
        "run_log"
    ]
    assert get_logged_runs(lake)[-1] == (0, 0, "success")


def test_repair_fills_only_gaps_requests_remaining_days_and_is_idempotent(spark, lake):
    existing_readings = [
        ("01-01T00", 1.0),
        ("01-01T01", None),
        ("01-01T02", 1.0),
        ("02-10T00", 1.0),
    ]
    raw_rows = [
        (f"2025-{time}:00:00", "R1", "wind", mw, "f", parse_datetime("2025-03-02"))
        for time, mw in existing_readings
    ]
    silver.build_readings(lake, POWER, make_df(spark, "power_readings", raw_rows))
    points = [
        {"ts": f"2025-01-01T{hour:02d}:00:00+10:00", "reading": 5.0}
        for hour in range(24)
    ]
    series = [
        {
            "metric": "power",
            "results": [{"result_name": "power_R1|wind", "points": points}],
        }
    ]
    responses_df = make_df(
        spark,
        "api_responses",
        [(7, "NET", "power", *[parse_datetime("2025-03-01")] * 3, 200, series)],
    )
    for _ in range(2):
        report_df = repair.repair_power_gaps(
            lake, responses_df, make_df(spark, "network_regions", [("R1", "NET")])
        )
        assert collect_sorted_rows(
            report_df, "repaired_hours", "open_hours", "recovered_mwh"
        ) == [(1, 0, 5.0), (21, 39 * 24, 105.0)]
        source_counts_df = (
            lake.read(tables.CLEANED[POWER]).groupBy("source_file", "power_mw").count()
        )
        assert collect_sorted_rows(source_counts_df) == [
            ("f", 1.0, 3),
            ("response:7", 5.0, 22),
        ]
        assert collect_sorted_rows(
            lake.read(tables.BACKFILL_REQUESTS),
            "network_code",
            "range_start",
            "range_end",
        ) == [
            ("NET", parse_datetime("2025-01-02"), parse_datetime("2025-02-03")),
            ("NET", parse_datetime("2025-02-03"), parse_datetime("2025-02-10")),
        ]


def test_network_minimum_imputes_missing_region_hour(spark, caplog):
    demand_by_region = {
        "A": {10: 50, 11: 30, 12: 40},
        "B": {10: 10, 12: 20},
        "stray": {10: 1},
    }
    rows = [
        (region, parse_datetime(f"2025-01-01 {hour}:00"), float(mw))
        for region in demand_by_region
        for hour, mw in demand_by_region[region].items()
    ]
    hourly_df = make_df(
        spark,
        "network_region string, market_hour timestamp_ntz, demand_mw double",
        rows,
    )
    actual_df = coincidence.find_network_minimums(
        hourly_df, make_df(spark, "network_regions", [("A", "NET"), ("B", "NET")])
    )
    assert collect_sorted_rows(actual_df) == [
        ("NET", parse_date("2025-01-01"), 11, 30.0 + 15.0, 2, 1, 30.0 + 10.0, 5.0)
    ]
    assert "'stray'" in caplog.text
