"""Build the tables that don't come from the market service: weather, installations and boundaries."""

from functools import partial

from pyspark.sql import DataFrame

from gridlake.cleaning import boundaries, census, installations
from gridlake.jobs import gold, silver, tables
from gridlake.runtime.tasks import run_concurrently
from gridlake.sources.lakehouse import Lakehouse


def build_places(
    lake: Lakehouse,
    raw_weather: DataFrame,
    raw_installations: DataFrame,
    raw_boundaries: DataFrame,
    raw_blocks: DataFrame,
) -> None:
    """Clean the three sources, then publish postcode capacity and the solar layer from them."""
    run_concurrently(
        lake.spark,
        [
            partial(silver.build_weather, lake, raw_weather),
            partial(silver.build_installations, lake, raw_installations),
            partial(silver.build_boundaries, lake, raw_boundaries),
        ],
    )
    installations_df = lake.read(tables.INSTALLATIONS)
    boundaries_df = lake.read(tables.BOUNDARIES)
    postcodes_df = boundaries.select_layer(
        boundaries_df, "postcode", census.CURRENT_EDITION, "postcode"
    )
    gold.publish_postcode_capacity(lake, installations_df)
    gold.publish_solar_layer(
        lake,
        postcodes_df,
        installations.solar_capacity(installations_df),
        census.blocks(raw_blocks),
    )
