"""Clustering of daily demand curves, from flat to those with a deep midday dip from rooftop solar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.market_time import DAYTIME
from gridlake.operators.clustering import run_kmeans
from gridlake.runtime.storage import materialize
from gridlake.sources.datasets import REGION_DAY_KEY

HOURS_PER_DAY = 24


def build_daily_curves(hourly_demand: DataFrame) -> DataFrame:
    """Return each complete day's `curve` (hourly demand normalised by its peak) and the curve's daytime mean."""
    hourly_demand_sql = ", ".join(
        f"max(if(hour = {hour}, demand_mw, NULL))" for hour in range(HOURS_PER_DAY)
    )
    daytime_terms = [f"curve[{hour}]" for hour in range(DAYTIME[0], DAYTIME[1] + 1)]
    return (
        hourly_demand.withColumn("hour", F.hour("market_hour"))
        .groupBy(*REGION_DAY_KEY)
        .agg(
            F.expr(f"array({hourly_demand_sql}) AS demands"),
            F.count("demand_mw").alias("hours"),
            F.max("demand_mw").alias("peak_mw"),
        )
        .filter(f"hours = {HOURS_PER_DAY} AND peak_mw > 0")
        .selectExpr(*REGION_DAY_KEY, "transform(demands, mw -> mw / peak_mw) AS curve")
        .selectExpr(
            "*", f"({' + '.join(daytime_terms)}) / {len(daytime_terms)} AS midday_ratio"
        )
    )


def cluster_days(hourly_demand: DataFrame, k: int = 4) -> DataFrame:
    """Assign daily curves to `k` clusters using k-means, initialised from quantiles of `midday_ratio`."""
    curves = materialize(build_daily_curves(hourly_demand))
    # With at most 20,001 distinct values, exact percentiles are cheap and keep initialisation deterministic.
    midday_ratio = F.round(F.greatest("midday_ratio", F.lit(-1.0)), 4)
    quantiles = (
        curves.agg(F.percentile(midday_ratio, [i / k for i in range(1, k)])).first()[0]
        or []
    )
    initial_assignment = sum(
        ((midday_ratio > quantile).cast("int") for quantile in quantiles), F.lit(0)
    )
    return run_kmeans(curves, "curve", HOURS_PER_DAY, initial_assignment, k).drop(
        "curve"
    )
