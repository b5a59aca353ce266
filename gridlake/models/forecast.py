"""A day-ahead forecast of hourly demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.market_time import hours, is_weekend
from gridlake.functions.values import finite, or_zero
from gridlake.models.backtest import first_test_day
from gridlake.models.conditions import WEATHER_FEATURES, build_weather_features
from gridlake.operators.regression import fit_ridge, predict
from gridlake.runtime.storage import materialize
from gridlake.sources.datasets import REGION_KEY, REGION_HOUR_KEY

_CONDITIONS = (*WEATHER_FEATURES, "weekend")
_FEATURES = (
    *(f"{name}_change" for name in _CONDITIONS),
    *(f"{name}_before" for name in (*_CONDITIONS, "demand_mw")),
)


def backtest_day_ahead(
    hourly_demand: DataFrame, region_weather: DataFrame
) -> DataFrame:
    """Return the actual demand, previous-day baseline and model forecast for each test hour.

    Each region's model predicts the day-over-day change in demand from the change in weather and day
    type, and from the lagged hour's deviations from the training means. Observed weather is a proxy
    for a weather forecast, and missing weather is imputed with the training mean. Regions with no
    training rows fall back to the baseline.
    """
    demand = hourly_demand.filter("demand_mw IS NOT NULL").select(
        *REGION_HOUR_KEY, "market_day", "demand_mw"
    )
    history = materialize(
        demand.join(build_weather_features(region_weather), REGION_HOUR_KEY, "left")
    )
    is_training = F.col("market_day") < first_test_day(history)
    examples = _with_previous_day_features(history, is_training)
    models = fit_ridge(
        examples.filter(is_training), REGION_KEY, _FEATURES, "(actual_mw - naive_mw)"
    )
    forecast = F.coalesce(finite(F.col("naive_mw") + predict(_FEATURES)), "naive_mw")
    return (
        examples.filter(~is_training)
        .join(models, REGION_KEY, "left")
        .select(
            *REGION_HOUR_KEY, "actual_mw", "naive_mw", forecast.alias("forecast_mw")
        )
    )


def _with_previous_day_features(history: DataFrame, is_training: Column) -> DataFrame:
    # Each window partition has one row per day, so its size is bounded by the date range.
    hour_window = Window.partitionBy(*REGION_KEY, "hour_of_day")

    def mean_centre(name: str) -> Column:
        return or_zero(
            F.col(name) - F.avg(F.when(is_training, F.col(name))).over(hour_window)
        )

    input_cols = (*_CONDITIONS, "demand_mw")
    previous_day = F.lag(F.struct("market_hour", "actual_mw", *input_cols))
    return (
        history.withColumns(
            {
                "hour_of_day": F.hour("market_hour"),
                "weekend": is_weekend("market_hour").cast("double"),
                "actual_mw": F.col("demand_mw"),
            }
        )
        .withColumns({name: mean_centre(name) for name in input_cols})
        .withColumn("before", previous_day.over(hour_window.orderBy("market_hour")))
        .filter(F.col("before.market_hour") + hours(24) == F.col("market_hour"))
        .selectExpr(
            *REGION_HOUR_KEY,
            "market_day",
            "actual_mw",
            "before.actual_mw AS naive_mw",
            *(f"{name} - before.{name} AS {name}_change" for name in _CONDITIONS),
            *(f"before.{name} AS {name}_before" for name in input_cols),
        )
    )
