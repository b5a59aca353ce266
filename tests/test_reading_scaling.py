"""Readings are shuffled once, partitioned by day, into tasks with a bounded row count."""

import re

import pytest

from gridlake.cleaning import readings
from gridlake.jobs import refresh, silver, tables
from gridlake.metrics import capacity, generation
from gridlake.plans.catalogue import QUERIES
from gridlake.plans.market import Market
from gridlake.runtime import tasks
from gridlake.sources.datasets import POWER
from tests.support import (
    assert_tables_equal,
    parse_datetime,
    make_df,
    get_executed_plan,
    get_plan_text,
    collect_sorted_rows,
    get_shuffle_types,
)


@pytest.fixture
def market(spark, awkward_dir):
    return Market(spark, awkward_dir)


@pytest.fixture
def tied_market(spark, tmp_path):
    """Return a market of synthetic power readings where two files tie on landing time in both NORTH and WEST."""
    early = parse_datetime("2025-03-02T00:00")
    late = parse_datetime("2025-03-03T00:00")
    versions = [
        ("NORTH", "wind", 9.0, "z_older.csv", early),
        ("NORTH", "wind", 8.0, "a_tied.csv", late),
        ("NORTH", "wind", 1.0, "b_tied.csv", late),
        ("SOUTH", "wind", 9.0, "z_older.csv", early),
        ("SOUTH", "wind", 1.5, "alone.csv", late),
        ("SOUTH", "wind", 2.0, "alone.csv", late),
        ("WEST", "wind", 7.0, None, None),
        ("WEST", "wind", 4.0, "undated.csv", None),
    ]
    raw_df = make_df(
        spark,
        "power_readings",
        [("2025-03-01T12:00:00", *version) for version in versions],
    )
    raw_df.write.parquet(str(tmp_path / "power_readings.parquet"))
    make_df(spark, "fueltechs", [("wind", "wind")]).write.parquet(
        str(tmp_path / "fueltechs.parquet")
    )
    return Market(spark, str(tmp_path))


def shuffles_by_reading_time(plan: str) -> bool:
    """Return whether the plan hash-partitions by fuel technology and reading timestamp or hour."""
    exchanges = re.findall(r"Exchange hashpartitioning.*", plan)
    return any(
        "fueltech" in exchange
        and re.search("market_time|market_hour|_groupingexpression", exchange)
        for exchange in exchanges
    )


def test_hourly_aggregation_of_stored_readings_shuffles_once_by_day(lake, market):
    silver.merge_readings(
        lake, POWER, readings.get_valid_rows(market.raw(POWER), POWER)
    )
    hourly_df = refresh.read_hourly_readings(lake, POWER)
    assert get_shuffle_types(hourly_df) == ["hash"]
    assert not shuffles_by_reading_time(get_plan_text(hourly_df))
    assert_tables_equal(
        hourly_df,
        readings.aggregate_hourly(readings.current(market.raw(POWER), POWER), POWER),
    )


def test_loads_are_written_and_deduplicated_by_day(lake, market, written_plans):
    for load_id in ("first", "again"):
        silver.merge_readings(
            lake, POWER, readings.get_valid_rows(market.raw(POWER), POWER), load_id
        )
    assert [get_shuffle_types(plan) for plan in written_plans] == [["range"]] * 2
    stored_df = lake.read(tables.CLEANED[POWER]).drop("versions")
    assert not shuffles_by_reading_time(get_plan_text(stored_df))
    assert_tables_equal(
        stored_df, readings.current(market.raw(POWER), POWER).select(*stored_df.columns)
    )


def test_quantiles_sort_only_after_repartition_sized_by_row_count(
    spark, awkward_dir, market, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1)
    expected_partitions = max(
        market.raw(POWER).count(), spark.sparkContext.defaultParallelism
    )
    first_shuffle = get_plan_text(
        QUERIES["approx_power_quantiles"](spark, awkward_dir)
    ).rpartition("Exchange")[2]
    assert f", {expected_partitions}), REPARTITION_BY_NUM" in first_shuffle
    assert "Sort" not in first_shuffle


def test_gap_repair_target_table_is_written_with_one_shuffle(
    spark, awkward_dir, written_plans
):
    QUERIES["power_gap_repair"](spark, awkward_dir)
    assert get_shuffle_types(written_plans[0]) == ["range"]


def test_cleaned_table_build_shuffles_once(lake, market, written_plans):
    silver.build_readings(lake, POWER, market.raw(POWER))
    assert [
        get_shuffle_types(plan) for plan in written_plans if "versions" in plan
    ] == [["range"]]


def test_gap_refetch_plan_avoids_shuffle_by_reading_time(spark, awkward_dir):
    assert not shuffles_by_reading_time(
        get_plan_text(QUERIES["gap_refetch_plan"](spark, awkward_dir))
    )


def test_series_gaps_avoids_shuffle_by_reading_time(spark, awkward_dir):
    assert not shuffles_by_reading_time(
        get_plan_text(QUERIES["series_gaps"](spark, awkward_dir))
    )


def test_generation_mix_at_minimum_avoids_shuffle_by_reading_time(spark, awkward_dir):
    assert not shuffles_by_reading_time(
        get_plan_text(QUERIES["generation_mix_at_minimum"](spark, awkward_dir))
    )


def test_power_demand_join_avoids_shuffle_by_reading_time(spark, awkward_dir):
    assert not shuffles_by_reading_time(
        get_plan_text(QUERIES["power_demand_join"](spark, awkward_dir))
    )


def test_resampling_adds_no_shuffle_at_either_grain(market):
    current_df = market.current(POWER)
    assert get_shuffle_types(generation.resample(current_df)) == 2 * get_shuffle_types(
        current_df
    )


def test_daily_energy_avoids_shuffle_by_reading_time(market):
    assert not shuffles_by_reading_time(
        get_plan_text(
            generation.compute_daily_energy(market.hourly_power, market.hourly_demand)
        )
    )


def test_fuel_mix_share_avoids_shuffle_by_reading_time(spark, awkward_dir):
    assert not shuffles_by_reading_time(
        get_plan_text(QUERIES["fuel_mix_share"](spark, awkward_dir))
    )


def test_fueltech_group_rollup_avoids_shuffle_by_reading_time(spark, awkward_dir):
    assert not shuffles_by_reading_time(
        get_plan_text(QUERIES["fueltech_group_rollup"](spark, awkward_dir))
    )


def test_bronze_power_profile_avoids_shuffle_by_reading_time(spark, awkward_dir):
    assert not shuffles_by_reading_time(
        get_plan_text(QUERIES["bronze_power_profile"](spark, awkward_dir))
    )


def test_deduplication_across_loads_prunes_columns_unused_by_summary(lake, market):
    for load_id in ("first", "again"):
        silver.merge_readings(
            lake, POWER, readings.get_valid_rows(market.raw(POWER), POWER), load_id
        )
    daily_df = generation.summarise_daily_readings(lake.read(tables.CLEANED[POWER]))
    assert "interval_utc" not in get_plan_text(daily_df)
    assert_tables_equal(
        daily_df,
        generation.summarise_daily_readings(readings.current(market.raw(POWER), POWER)),
    )


def test_build_limits_rows_per_scan_task(lake, market, rows_per_scan):
    raw_df = market.raw(POWER)
    silver.build_readings(lake, POWER, raw_df)
    assert rows_per_scan(raw_df) <= tasks.ROWS_PER_SCAN < raw_df.count()


def test_series_gaps_limits_scan_size_and_deduplicates_once(
    spark, awkward_dir, market, rows_per_scan
):
    assert (
        get_executed_plan(QUERIES["series_gaps"](spark, awkward_dir)).count(
            "partial_max(struct(landed_utc"
        )
        == 1
    )
    assert (
        rows_per_scan(market.raw(POWER))
        <= tasks.ROWS_PER_SCAN
        < market.raw(POWER).count()
    )


def test_power_demand_join_avoids_hourly_shuffle_and_broadcast(spark, awkward_dir):
    plan = get_plan_text(QUERIES["power_demand_join"](spark, awkward_dir))
    assert not re.search(
        "Broadcast|Exchange.*(market_time|market_hour|_groupingexpression)", plan
    )
    assert get_shuffle_types(plan) == ["hash", "hash"]


def test_resampling_limits_scan_size_and_reuses_shuffle_across_grains(
    spark, awkward_dir, market, rows_per_scan
):
    assert get_shuffle_types(
        get_executed_plan(QUERIES["resample_interval"](spark, awkward_dir))
    ) == ["hash"]
    assert (
        rows_per_scan(market.raw(POWER))
        <= tasks.ROWS_PER_SCAN
        < market.raw(POWER).count()
    )


def test_hourly_demand_and_monthly_capacity_each_shuffle_once(market):
    assert (
        get_shuffle_types(capacity.compute_monthly_capacity(market.figures))
        == get_shuffle_types(market.hourly_demand_by_day)
        == ["hash"]
    )
    assert_tables_equal(market.hourly_demand_by_day, market.hourly_demand)


def test_fuel_mix_share_limits_scan_size_and_deduplicates_once(
    spark, awkward_dir, market, rows_per_scan
):
    assert (
        get_executed_plan(QUERIES["fuel_mix_share"](spark, awkward_dir)).count(
            "partial_max(struct(landed_utc"
        )
        == 1
    )
    assert (
        rows_per_scan(market.raw(POWER))
        <= tasks.ROWS_PER_SCAN
        < market.raw(POWER).count()
    )


def test_fueltech_group_rollup_limits_scan_size_and_deduplicates_once(
    spark, awkward_dir, market, rows_per_scan
):
    plan = get_executed_plan(QUERIES["fueltech_group_rollup"](spark, awkward_dir))
    assert plan.count("partial_max(struct(landed_utc") == 1
    assert (
        rows_per_scan(market.raw(POWER))
        <= tasks.ROWS_PER_SCAN
        < market.raw(POWER).count()
    )


@pytest.mark.parametrize("query", ["resample_interval", "fueltech_group_rollup"])
def test_shuffle_includes_only_tie_breaking_file_names(
    spark, tied_market, monkeypatch, query
):
    shuffled_file_names = []
    original_repartition = readings.by_region_day

    def repartition_spy(df, *args):
        shuffled_file_names.extend(
            collect_sorted_rows(df.filter("source_file IS NOT NULL"), "source_file")
        )
        return original_repartition(df, *args)

    monkeypatch.setattr(readings, "by_region_day", repartition_spy)
    QUERIES[query](spark, tied_market.data_dir)
    assert shuffled_file_names == [("a_tied.csv",), ("b_tied.csv",), ("undated.csv",)]


@pytest.mark.parametrize("listed", [0, 1, 2])
def test_file_names_break_ties_regardless_of_tie_list_limit(
    tied_market, monkeypatch, listed
):
    monkeypatch.setattr(readings, "MOST_LISTED_TIES", listed)
    latest_rows = collect_sorted_rows(
        tied_market.power_values, "network_region", "power_mw", "versions"
    )
    assert latest_rows == [("NORTH", 1.0, 3), ("SOUTH", 2.0, 3), ("WEST", 4.0, 2)]
