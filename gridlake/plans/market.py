"""Access to a folder of input tables and the cleaned views shared across queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridlake.cleaning import boundaries, census, installations, readings, weather
from gridlake.metrics import minimum_demand
from gridlake.runtime.storage import materialize
from gridlake.sources.datasets import DEMAND, POWER, Dataset
from gridlake.sources.inputs import read_table
from gridlake.spatial import cells, regions, solar_layer


class Market:
    """Lazily built views of the tables in `data_dir`.

    Polygon validation dominates the cost of a spatial query, so `outlines` is a SQL predicate that
    filters `boundaries` to the rows the query needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        outlines: str = f"edition = {census.CURRENT_EDITION}",
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.outlines = outlines

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def raw(self, dataset: Dataset) -> DataFrame:
        return self.table(f"{dataset.name}_readings")

    def current(self, dataset: Dataset) -> DataFrame:
        # Demand has one series per region, so it is small enough for map-side aggregation before the shuffle.
        deduplicate = readings.current if dataset == DEMAND else readings.current_by_day
        return deduplicate(self.raw(dataset), dataset)

    @cached_property
    def power_values(self) -> DataFrame:
        """Deduplicated power readings, for queries that don't need source file metadata."""
        return readings.get_current_values_by_day(self.raw(POWER), POWER)

    @cached_property
    def hourly_power(self) -> DataFrame:
        return readings.aggregate_hourly(self.power_values, POWER)

    @cached_property
    def hourly_demand(self) -> DataFrame:
        return readings.aggregate_hourly(self.current(DEMAND), DEMAND)

    @cached_property
    def hourly_demand_by_day(self) -> DataFrame:
        """`hourly_demand` partitioned by region and day. Costs two extra scans but saves one shuffle of readings."""
        return readings.aggregate_hourly(
            readings.get_current_values_by_day(self.raw(DEMAND), DEMAND), DEMAND
        )

    @cached_property
    def daily_minimums(self) -> DataFrame:
        return minimum_demand.daily_minimums(self.hourly_demand)

    @cached_property
    def observations(self) -> DataFrame:
        return weather.current(self.table("weather_obs"))

    @cached_property
    def temperatures(self) -> DataFrame:
        """Deduplicated observations, materialized for queries that read both their locations and their values."""
        columns = ["station_id", "observed_utc", "market_time", "temp_c", "lon", "lat"]
        return materialize(self.observations.select(*columns))

    @cached_property
    def region_weather(self) -> DataFrame:
        return weather.region_weather(self.observations)

    @cached_property
    def figures(self) -> DataFrame:
        return installations.current(self.table("installations"))

    @cached_property
    def solar_capacity(self) -> DataFrame:
        return installations.solar_capacity(self.figures)

    @cached_property
    def blocks(self) -> DataFrame:
        return census.blocks(self.table("dwelling_blocks"))

    @cached_property
    def links(self) -> DataFrame:
        return census.links(self.table("postcode_crosswalk"))

    @cached_property
    def shapes(self) -> DataFrame:
        filtered_df = self.table("boundaries").filter(self.outlines)
        return boundaries.shapes(boundaries.validate_boundaries(filtered_df))

    @cached_property
    def postcodes(self) -> DataFrame:
        return boundaries.select_layer(
            self.shapes, "postcode", census.CURRENT_EDITION, "postcode"
        )

    @cached_property
    def regions(self) -> DataFrame:
        return boundaries.select_layer(
            self.shapes, "region", census.CURRENT_EDITION, "network_region"
        )

    @cached_property
    def solar_layer(self) -> DataFrame:
        return solar_layer.allocate_capacity(
            cells.compute_covering_cells(self.postcodes),
            self.solar_capacity,
            self.blocks,
        )

    @cached_property
    def dwelling_shares(self) -> DataFrame:
        return regions.dwelling_shares(self.blocks, self.regions)
