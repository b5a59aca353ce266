"""Tests for planning pulls, calling the API and writing responses to the landing folder."""

import json
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from gridlake.functions.market_time import MARKET_ZONE
from gridlake.ingest import chunks, responses
from gridlake.jobs import pulls
from gridlake.sources.datasets import DEMAND, POWER
from gridlake.sources.landing import LandingFolder
from gridlake.sources.service import LiveService, SavedReplies
from tests.support import parse_datetime, make_df, write_file, collect_sorted_rows

START = parse_datetime("2025-01-01")
END = parse_datetime("2025-01-06")
TIME = "2025-01-01T00:00:00+10:00"


def series(metric: str, **results: list) -> dict:
    result_entries = [
        {
            "result_name": name,
            "points": [{"ts": TIME, "reading": value} for value in values],
        }
        for name, values in results.items()
    ]
    return {"metric": metric, "results": result_entries}


def make_response_row(response_id: int, dataset: str, *all_series: dict) -> tuple:
    return response_id, "NET", dataset, START, END, END, 200, list(all_series)


def make_fake_live_service(
    call_log: Path, fail_on_date: datetime | None = None, error=None
) -> LiveService:
    """Build a fake service that returns one point per metric and appends a line to `call_log` per call.

    A demand request starting on `fail_on_date` raises `error` if given, and otherwise returns HTTP 503.
    """

    def fetch(network_code, date_start, date_end, interval, metrics, grouping):
        with call_log.open("a") as log:
            log.write(
                f"{date_start:%d} {interval} {'+'.join(metrics)} by {'+'.join(grouping)}\n"
            )
        if date_start == fail_on_date and "demand" in metrics:
            if error:
                raise error
            return 503, None
        label = "R1|wind" if "fueltech" in grouping else "R1"
        points = [{"ts": date_start.replace(tzinfo=MARKET_ZONE), "reading": 1.5}]
        return 200, [
            {
                "metric": m,
                "results": [{"result_name": f"{m}_{label}", "points": points}],
            }
            for m in metrics
        ]

    return LiveService(fetch, connections=2, pause_seconds=0)


def read_csv_contents(folder: Path) -> dict[str, str]:
    return {path.name: path.read_text() for path in folder.rglob("*.csv")}


datetime_strategy = st.datetimes(
    parse_datetime("2023-12-01"), parse_datetime("2024-12-01")
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            datetime_strategy,
            datetime_strategy,
            st.integers(-1, 40) | st.just(2**31 - 1),
        ),
        min_size=10,
        max_size=30,
    )
)
def test_chunks_cover_range_without_gaps_or_overlaps(spark, ranges):
    request_rows = [
        (request_id, "NET", "backfill", START, *bounds)
        for request_id, bounds in enumerate(ranges)
    ]
    plan = collect_sorted_rows(
        chunks.plan_backfill_chunks(make_df(spark, "ingest_requests", request_rows))
    )
    for request_id, (start, end, max_days) in enumerate(ranges):
        boundaries = [start]
        while boundaries[-1] < end and max_days >= 1:
            boundaries.append(
                min(boundaries[-1] + timedelta(days=min(max_days, 999)), end)
            )
        assert [row[3:5] for row in plan if row[0] == request_id] == list(
            pairwise(boundaries)
        )


def test_rejects_chunk_length_below_one_day(spark):
    with pytest.raises(ValueError, match="one day"):
        pulls.build_backfill_requests(spark, ["NET"], START, END, max_days=0)


@pytest.mark.parametrize("error", [None, TimeoutError])
def test_resumed_backfill_fetches_only_incomplete_chunks(
    spark, landing, tmp_path, error
):
    requests_df = pulls.build_backfill_requests(spark, ["NET"], START, END, max_days=2)
    initial_report_df = pulls.backfill(
        requests_df,
        make_fake_live_service(
            tmp_path / "first.log", parse_datetime("2025-01-03"), error
        ),
        landing,
    )
    assert collect_sorted_rows(initial_report_df) == [(1, 3, 0, 2, 1, 4)]
    assert len(read_csv_contents(tmp_path)) == 4

    partial_file = write_file(
        tmp_path,
        "NET/backfill/power_region_fueltech_20250103_20250105.csv",
        "cut short",
    )
    resumed_report_df = pulls.backfill(
        requests_df, make_fake_live_service(tmp_path / "second.log"), landing
    )
    assert collect_sorted_rows(resumed_report_df) == [(1, 3, 2, 1, 0, 2)]
    assert sorted((tmp_path / "second.log").read_text().splitlines()) == [
        "03 1h demand+demand_gross by network_region",
        "03 1h power by network_region+fueltech",
    ]
    assert (
        partial_file.read_text()
        == f"{POWER.header}\n2025-01-03T00:00:00+10:00,R1,wind,1.5\n"
    )

    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert collect_sorted_rows(
        pulls.backfill(
            requests_df, make_fake_live_service(tmp_path / "third.log"), landing
        )
    ) == [(1, 3, 3, 0, 0, 0)]
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before


def test_backfill_keeps_completed_batches_after_crash(spark, landing, tmp_path):
    class CrashOnSecondBatchService:
        def replies(self, calls):
            if read_csv_contents(tmp_path):
                raise KeyboardInterrupt
            return service.replies(calls)

    service = make_fake_live_service(tmp_path / "calls.log")
    requests_df = pulls.build_backfill_requests(
        spark, ["NET"], START, parse_datetime("2025-01-13"), max_days=1
    )
    with pytest.raises(KeyboardInterrupt):
        pulls.backfill(
            requests_df, CrashOnSecondBatchService(), landing, chunks_per_wave=6
        )
    completed_chunks = len(read_csv_contents(tmp_path)) // 2
    assert 0 < completed_chunks < 12
    resumed_report_df = pulls.backfill(requests_df, service, landing, chunks_per_wave=4)
    assert collect_sorted_rows(resumed_report_df) == [
        (1, 12, completed_chunks, 12 - completed_chunks, 0, 2 * (12 - completed_chunks))
    ]


def test_recent_pulls_write_separate_files_timestamped_in_market_time(
    spark, landing, tmp_path
):
    service = make_fake_live_service(tmp_path / "calls.log")
    for run_time in (
        parse_datetime("2026-03-15 14:30:00"),
        parse_datetime("2026-03-15 23:05:09Z"),
    ):
        report_df = pulls.pull_recent(
            pulls.build_recent_requests(spark, ["NET"], run_time),
            service,
            landing,
            days=2,
        )
    assert sorted(read_csv_contents(tmp_path)) == [
        f"{dataset.file_prefix}_{timestamp}.csv"
        for dataset in (DEMAND, POWER)
        for timestamp in ("20260315_143000", "20260316_090509")
    ]
    expected = (
        parse_datetime("2026-03-14 09:00"),
        parse_datetime("2026-03-16 09:00"),
        "landed",
        1,
        1.5,
    )
    assert (
        collect_sorted_rows(
            report_df, "date_start", "date_end", "status", "row_count", "value_sum"
        )
        == [expected] * 2
    )


def test_files_have_columns_in_schema_order_and_are_empty_without_records(
    spark, landing, tmp_path, caplog
):
    response_rows = [
        make_response_row(1, "power", series("power", power_R1=[1.0])),
        make_response_row(
            2,
            "demand",
            series("demand_gross", demand_gross_R1=[9.0]),
            series("demand", demand_R1=[7.0]),
        ),
    ]
    requests_df = pulls.build_backfill_requests(spark, ["NET"], START, END)
    pulls.backfill(
        requests_df,
        SavedReplies(make_df(spark, "api_responses", response_rows)),
        landing,
    )
    assert read_csv_contents(tmp_path) == {
        "power_region_fueltech_20250101_20250106.csv": "",
        "demand_region_20250101_20250106.csv": f"{DEMAND.header}\n{TIME},R1,7.0,9.0\n",
    }
    assert "'power_R1'" in caplog.text


def test_result_names_are_parsed_by_metric_prefix_and_demand_keeps_last_reading(spark):
    response_rows = [
        make_response_row(
            1,
            "power",
            series("power", **{"power_R_1|a|b": [1.0, None], "other_R1|wind": [2.0]}),
        ),
        make_response_row(
            2,
            "demand",
            series("demand", demand_R1=[1.0, None], demand_gross_R1=[3.0, 4.0]),
        ),
    ]
    responses_df = make_df(spark, "api_responses", response_rows)
    power_rows = collect_sorted_rows(
        responses.power_records(responses_df), "network_region", "fueltech", "power"
    )
    assert power_rows == [("R_1", "a|b", None), ("R_1", "a|b", 1.0)]
    demand_rows = collect_sorted_rows(
        responses.demand_records(responses_df),
        "network_region",
        "demand",
        "demand_gross",
    )
    assert demand_rows == [("R1", None, None), ("gross_R1", 4.0, None)]


def test_saved_json_responses_are_read_with_declared_schema(spark, tmp_path):
    responses_df = make_df(
        spark,
        "api_responses",
        [make_response_row(1, "demand", series("demand", demand_R1=[1.0, None]))],
    )
    path = write_file(
        tmp_path,
        "replies.json",
        json.dumps(responses_df.first().asDict(True), default=datetime.isoformat),
    )
    assert (
        SavedReplies.read(spark, path, "json").responses.collect()
        == responses_df.collect()
    )


def test_landing_read_scans_only_requested_files(spark, landing, tmp_path):
    for suffix in ("new 1+", "old"):
        write_file(
            tmp_path, f"NET/demand_region_{suffix}.csv", DEMAND.header, "t,R1,7,9"
        )
    requested_files_df = make_df(
        spark,
        "file_path string",
        [("NET/demand_region_new 1+.csv",), ("NET/demand_region_absent.csv",)],
    )
    actual_df = landing.rows(
        DEMAND, landing.files(landing.listing_of(requested_files_df))
    )
    assert collect_sorted_rows(actual_df, "source_file") == [
        ("NET/demand_region_new 1+.csv",)
    ]
    assert sum(path.endswith(".csv") for path in actual_df.inputFiles()) == 1
    assert landing.rows(DEMAND).count() == 2


def test_landing_round_trips_special_characters_and_extreme_numbers(spark, tmp_path):
    landing = LandingFolder(spark, tmp_path / "a b+c%20", multiline=True)
    texts = ["a,b", 'say "x"', " padded ", "back\\slash", "two\nlines", "#note", "é"]
    rows = [
        (text, text, "wind", number)
        for text in texts
        for number in (1e-300, -1.2345678901234567e22, None)
    ]
    records_df = make_df(
        spark,
        "interval_text string, network_region string, fueltech string, power double",
        rows,
    )
    records_df = records_df.selectExpr(
        "*",
        "'power' AS dataset",
        "'_x y/[a]{b}*/power_region_fueltech_1.csv' AS file_path",
    )
    landing.write(
        records_df, records_df.withColumns(dict.fromkeys(DEMAND.values, F.lit(0.0)))
    )
    assert collect_sorted_rows(
        landing.rows(POWER), *POWER.columns, "source_file"
    ) == collect_sorted_rows(records_df.drop("dataset"))


def test_write_rejects_path_outside_landing_folder(spark, tmp_path):
    lines_df = make_df(spark, "file_path string", [("../escaped.csv",)])
    with pytest.raises(PythonException, match="leads out"):
        LandingFolder(spark, tmp_path / "inner").write_lines(lines_df, F.lit("x"), [])
    assert not read_csv_contents(tmp_path)
