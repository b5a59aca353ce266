"""Tests that evaluate models on held-out days and compare approximate aggregates with exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlake.audit.readings import estimate_distinct_counts
from gridlake.models import forecast, low_days, sensitivity
from gridlake.plans.catalogue import QUERIES
from gridlake.plans.market import Market
from gridlake.runtime.storage import materialize
from tests.support import (
    assert_tables_equal,
    make_df,
    collect_sorted_rows,
    query_sql_term,
)


@pytest.fixture(scope="module")
def history(spark, sample_dir):
    market = Market(spark, sample_dir)
    return materialize(market.hourly_demand), materialize(market.region_weather)


def test_forecast_is_finite_for_every_test_hour_with_previous_day_data(spark, data_dir):
    result = QUERIES["demand_forecast_day_ahead"](spark, data_dir).toArrow()
    assert_tables_equal(
        result.drop_columns("forecast_mw"),
        query_sql_term(data_dir, "forecast_hours").to_arrow_table(),
    )
    assert np.isfinite(result["forecast_mw"].to_numpy()).all()


def test_forecast_beats_naive_baseline_without_data_leakage(history):
    demand_df, weather_df = history
    backtest_pdf = forecast.backtest_day_ahead(demand_df, weather_df).toPandas()
    model_mae, naive_mae = (
        (backtest_pdf[column] - backtest_pdf.actual_mw).abs().mean()
        for column in ("forecast_mw", "naive_mw")
    )
    assert model_mae <= 0.5 * naive_mae

    cutoff_day = backtest_pdf.market_hour.min().date() + pd.Timedelta(days=2)
    perturbed_df = demand_df.withColumn(
        "demand_mw", F.expr(f"demand_mw * if(market_day >= '{cutoff_day}', 3, 1)")
    )
    merged_pdf = backtest_pdf.merge(
        forecast.backtest_day_ahead(perturbed_df, weather_df).toPandas(),
        on=["network_region", "market_hour"],
    )
    through_cutoff_pdf = merged_pdf[merged_pdf.market_hour.dt.date <= cutoff_day]
    np.testing.assert_allclose(
        through_cutoff_pdf.forecast_mw_x, through_cutoff_pdf.forecast_mw_y, atol=1e-6
    )


def test_low_day_labels_use_training_quartile(spark, data_dir):
    result = QUERIES["low_demand_day_classifier"](spark, data_dir).toArrow()
    assert_tables_equal(
        result.drop_columns("probability"),
        query_sql_term(data_dir, "low_day_labels").to_arrow_table(),
    )
    assert result["probability"].to_pandas().between(0, 1).all()


def test_low_day_classifier_has_high_auc_without_data_leakage(history):
    demand_df, weather_df = history
    backtest_df = low_days.backtest_low_days(demand_df, weather_df)
    backtest_pdf = backtest_df.toPandas()
    positive_scores, negative_scores = (
        backtest_pdf.probability[backtest_pdf.is_low == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.9

    perturbed_df = demand_df.withColumn(
        "demand_mw",
        F.expr(
            f"if(market_day >= '{backtest_pdf.market_day.min()}', -1, 1) * demand_mw"
        ),
    )
    assert_tables_equal(
        low_days.backtest_low_days(perturbed_df, weather_df).drop("is_low"),
        backtest_df.drop("is_low"),
    )


def test_regression_matches_numpy_least_squares(spark, data_dir):
    hourly_pdf = (
        query_sql_term(data_dir, "daytime_weather")
        .df()
        .dropna(subset=["temp_c", "irradiance_wm2"])
    )
    expected = []
    for region, region_pdf in hourly_pdf.groupby("network_region"):
        if len(region_pdf) >= 24:
            design_matrix = np.column_stack(
                [np.ones(len(region_pdf)), region_pdf.irradiance_wm2, region_pdf.temp_c]
            )
            weights, (sse,), *_ = np.linalg.lstsq(
                design_matrix, region_pdf.suppression_mw
            )
            mse = sse / len(region_pdf)
            r_squared = 1 - mse / region_pdf.suppression_mw.var(ddof=0)
            expected.append((region, len(region_pdf), *weights, mse**0.5, r_squared))
    assert_tables_equal(
        QUERIES["suppression_weather_regression"](spark, data_dir), expected
    )


def test_regression_is_null_when_rank_deficient_and_exact_for_perfect_fit(spark):
    row_factories = {
        "constant_input": lambda n: (n * 1.0, n * 7.0, 20.1),
        "inputs_in_line": lambda n: (n % 5 * 1.0, n * 7.0, 0.1 * n + 3),
        "constant_output": lambda n: (5.0, n * 7.0, n % 4 * 1.0),
        "perfect": lambda n: (9000 + 300.0 * n - 2 * (n % 4), n * 30.0, n % 4 * 1.0),
    }
    rows = [
        (region, *make_row(n))
        for region, make_row in row_factories.items()
        for n in range(24)
    ]
    hourly_df = make_df(
        spark,
        "network_region string, suppression_mw double, irradiance_wm2 double, temp_c double",
        rows,
    )
    expected = [
        ("constant_input", 24, *[None] * 5),
        ("inputs_in_line", 24, *[None] * 5),
        ("constant_output", 24, 5, 0, 0, 0, None),
        ("perfect", 24, 9000, 10, -2, 0, 1),
    ]
    assert_tables_equal(sensitivity.fit_suppression(hourly_df), expected, within=1e-8)


def test_daily_shapes_converge_to_four_clusters_comparable_to_quartile_baseline(
    spark, data_dir
):
    days = sorted(query_sql_term(data_dir, "complete_days").fetchall())
    actual = collect_sorted_rows(QUERIES["daily_shape_clusters"](spark, data_dir))
    assert [row[:2] for row in actual] == [day[:2] for day in days]

    curves = np.array([np.divide(day[2], max(day[2])) for day in days])
    midday_means, labels, distances = np.array([row[2:] for row in actual]).T
    assert set(labels) == {0, 1, 2, 3}
    centroid_distances = np.linalg.norm(
        curves[:, None] - [curves[labels == n].mean(axis=0) for n in range(4)], axis=2
    )
    np.testing.assert_allclose(midday_means, curves[:, 10:16].mean(axis=1), atol=1e-6)
    np.testing.assert_allclose(
        distances,
        centroid_distances[np.arange(len(days)), labels.astype(int)],
        atol=1e-6,
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.95
    quartiles = np.array_split(curves[midday_means.argsort()], 4)
    assert (distances**2).sum() <= 1.1 * sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    readings = {
        row[:2]: np.array(row[2])
        for row in query_sql_term(data_dir, "fuel_outputs").fetchall()
    }
    actual = QUERIES["approx_power_quantiles"](spark, data_dir).collect()
    assert len(actual) == len(readings)
    for row in actual:
        values = readings[row.network_region, row.fueltech]
        assert (row.readings, row.min_mw, row.max_mw) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in (
            (0.05, row.p05_mw),
            (0.5, row.p50_mw),
            (0.95, row.p95_mw),
        ):
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    actual = collect_sorted_rows(QUERIES["approx_distinct_readings"](spark, data_dir))
    for row, expected in zip(
        actual,
        sorted(query_sql_term(data_dir, "distinct_readings").fetchall()),
        strict=True,
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark, sample_dir):
    raw_df = Market(spark, sample_dir).table("power_readings")
    deduplicated_counts_df = estimate_distinct_counts(raw_df.distinct().coalesce(1))
    duplicated_counts_df = estimate_distinct_counts(raw_df.union(raw_df).repartition(5))
    assert_tables_equal(
        deduplicated_counts_df.drop("usable_rows"),
        duplicated_counts_df.drop("usable_rows"),
    )
