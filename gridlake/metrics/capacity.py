"""Installed small-scale capacity by postcode, and its reporting lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.cleaning import installations
from gridlake.functions.market_time import month_number
from gridlake.functions.values import or_zero, rounded
from gridlake.operators.sequences import rank_distinct_values
from gridlake.runtime.storage import materialize


def compute_monthly_capacity(current_figures: DataFrame) -> DataFrame:
    """Compute added, trailing-year and cumulative capacity. Each window partition has one row per month."""
    month_window = Window.partitionBy("postcode", "technology").orderBy("month_no")
    return (
        current_figures.fillna(0, ["capacity_kw", "installs"])
        .withColumn("month_no", month_number("install_month"))
        .select(
            *installations.KEY,
            F.col("capacity_kw").alias("added_kw"),
            F.sum("capacity_kw")
            .over(month_window.rangeBetween(-11, 0))
            .alias("trailing_year_kw"),
            F.sum("capacity_kw").over(month_window).alias("cumulative_kw"),
            F.sum("installs").over(month_window).alias("cumulative_installs"),
            "provisional",
        )
    )


def compute_reporting_lag(raw_df: DataFrame) -> DataFrame:
    """Compute the share of final capacity reported per technology and age, using non-provisional months."""
    month_keys = ["technology", "install_month"]
    finalized_df = installations.with_age(
        installations.figures(raw_df), "install_month", raw_df
    ).filter("NOT provisional")
    # A postcode's current figure for a month is the maximum value in the latest release that reports it.
    is_latest_release = F.col("release_date") == F.max("release_date").over(
        Window.partitionBy(*installations.KEY)
    )
    snapshots = (
        finalized_df.groupBy(*installations.KEY, "release_date")
        .agg(or_zero(F.max("capacity_kw")).alias("stated_kw"))
        .withColumn("current_kw", F.when(is_latest_release, F.col("stated_kw")))
        .groupBy(*month_keys, "release_date")
        .agg(
            F.sum("stated_kw").alias("reported_kw"),
            F.sum("current_kw").alias("current_kw"),
        )
        .withColumn(
            "final_kw", F.sum("current_kw").over(Window.partitionBy(*month_keys))
        )
        .withColumn(
            "age_months", month_number("release_date") - month_number("install_month")
        )
    )
    return (
        snapshots.filter(
            F.col("age_months").between(1, installations.PROVISIONAL_MONTHS)
        )
        .groupBy("technology", "age_months")
        .agg(
            F.count("*").alias("snapshots"),
            F.sum("reported_kw").alias("reported_kw"),
            F.sum("final_kw").alias("final_kw"),
        )
        .withColumn("completeness", F.try_divide("reported_kw", "final_kw"))
    )


def nowcast_capacity(raw_df: DataFrame) -> DataFrame:
    """Estimate final capacity by dividing provisional figures by the historical completeness at the same age."""
    join_keys = ["technology", "age_months"]
    # Materialize so the planner knows its size (twelve rows per technology) when planning the join.
    lag_df = materialize(
        compute_reporting_lag(raw_df)
        .filter("completeness > 0")
        .select(*join_keys, "completeness")
    )
    return (
        installations.current(raw_df)
        .filter("provisional")
        .join(lag_df, join_keys, "left")
        .selectExpr(
            *installations.KEY,
            "age_months",
            "capacity_kw AS reported_kw",
            "completeness",
            "capacity_kw / completeness AS estimated_kw",
        )
    )


def compute_battery_uptake(current_figures: DataFrame) -> DataFrame:
    """Rank postcodes with home batteries by capacity and compute their ratio of battery to rooftop solar capacity."""
    totals = materialize(
        current_figures.filter("technology IN ('battery', 'solar')")
        .groupBy("postcode", "technology")
        .agg(
            F.min("install_month").alias("first_month"),
            or_zero(F.sum("installs")).alias("installs"),
            rounded(or_zero(F.sum("capacity_kw"))).alias("kw"),
        )
    )
    battery_totals = totals.filter("technology = 'battery'")
    solar_totals = totals.filter("technology = 'solar'").selectExpr(
        "postcode", "kw AS solar_kw"
    )
    return (
        battery_totals.join(
            rank_distinct_values(battery_totals, ["technology"], "kw"),
            ["technology", "kw"],
        )
        .join(solar_totals, "postcode", "left")
        .selectExpr(
            "postcode",
            "first_month",
            "installs AS battery_installs",
            "kw AS battery_kw",
            "coalesce(solar_kw, 0D) AS solar_kw",
            "try_divide(kw, solar_kw) AS battery_to_solar",
            "1 + total - below - equal AS capacity_rank",
        )
    )


def compute_solar_penetration(
    current_figures: DataFrame, census_blocks: DataFrame
) -> DataFrame:
    """Compute solar systems and kW per dwelling for every postcode in the census."""
    dwellings = (
        census_blocks.filter("postcode IS NOT NULL")
        .groupBy("postcode")
        .agg(F.sum("dwellings").alias("dwellings"))
    )
    solar_totals = (
        current_figures.filter("technology = 'solar'")
        .groupBy("postcode")
        .agg(
            F.sum("installs").alias("solar_installs"),
            F.sum("capacity_kw").alias("solar_kw"),
        )
    )
    return (
        dwellings.join(solar_totals, "postcode", "left")
        .fillna(0, ["solar_installs", "solar_kw"])
        .withColumns(
            {
                "penetration": F.try_divide("solar_installs", "dwellings"),
                "kw_per_dwelling": F.try_divide("solar_kw", "dwellings"),
            }
        )
    )
