"""Estimate the probability that a day's minimum demand is among its region's lowest."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.market_time import day_of, in_hours, is_weekend
from gridlake.functions.values import finite, or_zero
from gridlake.metrics.minimum_demand import daily_minimums
from gridlake.models.backtest import first_test_day
from gridlake.models.conditions import WEATHER_FEATURES, build_weather_features
from gridlake.operators.regression import fit_ridge, predict
from gridlake.runtime.storage import materialize
from gridlake.sources.datasets import REGION_KEY, REGION_DAY_KEY

_FEATURES = (*WEATHER_FEATURES, "weekend")
# With this slope, the logistic function approximates the standard normal CDF to within 0.01.
_LOGISTIC_SLOPE = 1.702


def backtest_low_days(
    hourly_demand: DataFrame,
    region_weather: DataFrame,
    num_quantiles: int = 4,
    min_days: int = 5,
) -> DataFrame:
    """Return the actual low-demand label and predicted low-demand probability for each test day.

    A day is low if its minimum is at or below the `1 / num_quantiles` quantile of the region's training
    minimums. Regions with fewer than `min_days` training days are excluded. The model regresses the
    minimum on daytime weather and day type, which makes better use of a short history than binary
    labels would, then estimates the probability that the prediction plus error is below the threshold.
    """
    hourly_demand = materialize(hourly_demand)
    is_training = F.col("market_day") < first_test_day(hourly_demand)
    daytime_weather = (
        build_weather_features(region_weather.filter(in_hours("market_hour")))
        .groupBy(*REGION_KEY, day_of("market_hour").alias("market_day"))
        .agg(*(F.avg(name).alias(name) for name in WEATHER_FEATURES))
    )
    # One row per region and day, so window partition size is bounded by the date range.
    region_window = Window.partitionBy(*REGION_KEY)
    centred_features = {
        name: or_zero(
            F.col(name) - F.avg(F.when(is_training, F.col(name))).over(region_window)
        )
        for name in WEATHER_FEATURES
    }
    threshold = F.expr(
        f"if(position = (training_days + {num_quantiles - 1}) div {num_quantiles}, demand_mw, NULL)"
    )
    examples = materialize(
        daily_minimums(hourly_demand)
        .join(daytime_weather, REGION_DAY_KEY, "left")
        .withColumns(
            {
                **centred_features,
                "weekend": is_weekend("market_day").cast("double"),
                "training_days": F.count_if(is_training).over(region_window),
                "position": F.row_number().over(
                    region_window.orderBy(~is_training, "demand_mw")
                ),
            }
        )
        .withColumn("threshold_mw", F.max(threshold).over(region_window))
        .filter(F.col("training_days") >= min_days)
    )
    models = fit_ridge(examples.filter(is_training), REGION_KEY, _FEATURES, "demand_mw")
    z_score = (F.col("threshold_mw") - predict(_FEATURES)) / F.greatest(
        "residual_sd", F.lit(1e-6)
    )
    probability = 1 / (1 + F.exp(-_LOGISTIC_SLOPE * or_zero(finite(z_score))))
    return (
        examples.filter(~is_training)
        .join(models, REGION_KEY)
        .select(
            *REGION_DAY_KEY,
            "threshold_mw",
            F.expr("demand_mw <= threshold_mw AS is_low"),
            probability.alias("probability"),
        )
    )
