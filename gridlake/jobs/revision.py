"""Incrementally update tables for only the regions and days affected by a batch of readings."""

from pyspark.sql import DataFrame

from gridlake.functions.market_time import day_of
from gridlake.operators.selection import days_in
from gridlake.runtime.storage import materialize
from gridlake.sources.datasets import REGION_DAY_KEY
from gridlake.sources.lakehouse import Lakehouse, Table


class IncrementalUpdate:
    """Read and replace the `region_days` affected by a batch of readings, in any table dated in market time.

    Partitions with no affected day are pruned, and rows for other regions or days are never written.
    """

    def __init__(self, lake: Lakehouse, readings: DataFrame):
        self.lake = lake
        affected_keys = readings.select(
            "network_region", day_of("market_time").alias("market_day")
        )
        self.region_days = materialize(affected_keys.distinct())
        self._days = days_in(self.region_days, "market_day")

    def stored(self, table: Table) -> DataFrame:
        """Return the table's current rows for the affected regions and days."""

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            dated_df = df.withColumn("market_day", day_of(table.dated_by))
            return dated_df.join(self.region_days, REGION_DAY_KEY, "left_semi")

        return self.lake.read(table, self._days, filter_affected_rows)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the affected regions and days with `df`. Those with no replacement rows are deleted."""
        self.lake.replace_rows(table, self.stored(table), df)
