"""Cleaning census blocks and the crosswalk between postcode editions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.values import finite

OLD_EDITION = 2016
CURRENT_EDITION = 2021


def blocks(raw: DataFrame) -> DataFrame:
    """Return census blocks with null and negative dwelling counts replaced by 0."""
    return raw.withColumn("dwellings", F.greatest("dwellings", F.lit(0)))


def links(crosswalk: DataFrame) -> DataFrame:
    """Return distinct old-to-new postcode pairs with a positive `weight`, keeping the maximum for duplicates."""
    return (
        crosswalk.filter(finite("weight") > 0)
        .dropna(subset=["old_postcode", "new_postcode"])
        .groupBy("old_postcode", "new_postcode")
        .agg(F.max("weight").alias("weight"))
    )
