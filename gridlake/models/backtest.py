"""Chronological train/test splitting, so models are evaluated only on days after the training period."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.operators.selection import days_in


def first_test_day(hourly_demand: DataFrame, holdout_divisor: int = 5) -> Column:
    """Return the start date of the test set: the last `1 / holdout_divisor` of days with demand in any region."""
    days = days_in(hourly_demand.filter("demand_mw IS NOT NULL"), "market_day")
    split_date = days[-ceil(len(days) / holdout_divisor)].isoformat() if days else None
    return F.lit(split_date).cast("date")
