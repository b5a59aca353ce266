"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from gridlake.plans.catalogue import QUERIES

# Queries that materialize no intermediate results, so explain() shows the full plan.
LAZY_QUERY_NAMES = """approx_distinct_readings approx_power_quantiles backfill_chunk_plan bronze_power_profile
    coincident_minimum_demand daily_minimum_demand demand_duration_curve demand_version_history
    demand_with_latest_weather drifted_file_recovery evening_ramp expectation_report flatten_power_series
    fuel_mix_share gap_refetch_plan generation_mix_at_minimum landed_chunk_coverage
    low_demand_weather_contrast minimum_demand_records pivot_demand_wide postcode_edition_align
    power_demand_join reconcile_counts resample_interval run_log_health schema_drift_report
    weather_demand_correlation worst_minimum_demand_days""".split()


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(name, mode="simple") -> str:
        QUERIES[name](spark, awkward_dir).explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERY_NAMES)
def test_plan_has_no_python_udf_single_partition_or_cross_join(plan_of, name):
    assert not re.findall(
        "Python|SinglePartition|CartesianProduct|NestedLoop", plan_of(name)
    )


def test_daily_minimums_parse_once_and_aggregate_before_every_shuffle(plan_of):
    plan = plan_of("daily_minimum_demand")
    assert plan.count("RLIKE") == 1
    assert (
        plan.count("Exchange") == len(re.findall(r"Exchange.*\n.*partial_", plan)) == 3
    )
    before_first_shuffle = plan.rpartition("Exchange")[2]
    assert "partial_max" in before_first_shuffle
    assert "hour(" in before_first_shuffle


def test_trailing_window_filter_is_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(interval_text,2025-03-02)" in plan_of(
        "trailing_market_window", "formatted"
    )


def test_flatten_power_series_pushes_down_filters_and_has_no_shuffle(plan_of):
    plan = plan_of("flatten_power_series", "formatted")
    assert "EqualTo(dataset,power)" in plan
    assert "EqualTo(http_status,200)" in plan
    assert "Exchange" not in plan


def test_polygons_to_cells_skips_revalidation_and_shuffles_once(plan_of):
    plan = plan_of("polygons_to_cells")
    assert "edge_no" not in plan
    assert plan.count("hashpartitioning") == 1
