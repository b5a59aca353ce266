"""End-to-end tests for the command-line interface."""

import pytest

from gridlake.cli import main
from gridlake.jobs import tables
from gridlake.operators.expectations import ExpectationFailed
from gridlake.sources.datasets import DEMAND
from tests.support import make_df, parse_date, write_file, collect_sorted_rows


def test_builds_lakehouse_from_scratch_and_refreshes_it(
    spark, lake, awkward_dir, tmp_path
):
    common_args = ["--lake", lake.root, "--prefix", lake.prefix]
    main(
        [
            "rebuild",
            *common_args,
            "--landing",
            f"{tmp_path}/all",
            "--replies",
            f"{awkward_dir}/api_responses.parquet",
        ]
    )
    main(["publish", *common_args, "--data", awkward_dir])
    write_file(
        tmp_path,
        "new/demand_region_1.csv",
        DEMAND.header,
        "2026-01-01T12:00:00,R1,-500,100",
    )
    main(["refresh", *common_args, "--landing", f"{tmp_path}/new"])

    assert ("R1", parse_date("2026-01-01"), -500.0) in collect_sorted_rows(
        spark.table(f"{lake.prefix}gold.answer_record_low")
    )
    assert not lake.read(tables.SOLAR_LAYER).isEmpty()
    assert collect_sorted_rows(lake.read(tables.UNPLACED_SOLAR), "postcode") == [
        ("0000",)
    ]
    assert set(collect_sorted_rows(lake.read(tables.RUN_LOG), "status")) == {
        ("success",)
    }


def test_overwritten_build_is_listed_as_superseded(spark, lake, capsys):
    for region in ("old", "new"):
        lake.overwrite(
            tables.RAW[DEMAND],
            make_df(spark, "demand_readings", [("t", region, 1.0, 1.0, "f", None)]),
        )
    main(["superseded", "--lake", lake.root, "--prefix", lake.prefix])
    assert collect_sorted_rows(
        spark.read.parquet(*capsys.readouterr().out.splitlines()), "network_region"
    ) == [("old",)]


def test_named_query_writes_result(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "daily_minimum_demand",
            "--data",
            awkward_dir,
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_backfill_exits_with_error_when_chunks_get_no_response(
    spark, awkward_dir, tmp_path
):
    fetch_args = [
        "--networks",
        "silent",
        "--landing",
        str(tmp_path),
        "--replies",
        f"{awkward_dir}/api_responses.parquet",
    ]
    with pytest.raises(SystemExit, match="run again"):
        main(["backfill", *fetch_args, "--start", "2024-03-09", "--end", "2024-03-10"])


def test_strict_load_fails_on_schema_drift_and_audit_reports_file(
    lake, tmp_path, capsys
):
    write_file(tmp_path, "demand_region_good.csv", DEMAND.header, "t,R1,7,9")
    write_file(
        tmp_path,
        "demand_region_swapped.csv",
        "interval,network_region,demand_gross,demand",
        "t,R1,9,7",
    )
    common_args = [
        "--lake",
        lake.root,
        "--prefix",
        lake.prefix,
        "--landing",
        str(tmp_path),
    ]
    with pytest.raises(ExpectationFailed, match="wrong header"):
        main(["load-full", *common_args, "--strict"])
    main(["load-new", *common_args])
    main(["audit", *common_args])
    output = capsys.readouterr().out
    assert "reordered" in output and "not_loaded" in output
    assert "good" not in output


def test_audit_reports_every_invalid_file(spark, lake, tmp_path, capsys):
    for index in range(50):
        write_file(tmp_path, f"in/demand_region_{index}.csv", "interval,demand", "t,7")
    common_args = [
        "--lake",
        lake.root,
        "--prefix",
        lake.prefix,
        "--landing",
        f"{tmp_path}/in",
    ]
    main(["audit", *common_args, "--out", f"{tmp_path}/out"])
    assert capsys.readouterr().out == "schema_drift: 50 files\nlost_rows: 50 files\n"
    assert spark.read.parquet(f"{tmp_path}/out/schema_drift").count() == 50
