"""Rasterise postcodes onto the grid. A piece is the intersection of one shape with one cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.geo import ancestor_cell, cell_side_km
from gridlake.operators.raster import rasterise
from gridlake.operators.selection import union_by_name
from gridlake.runtime.storage import materialize

# Overlaps of up to one square metre are slivers caused by rounding error and are discarded.
SLIVER_KM2 = 1e-6
# The coarsest grid level in use, with 64 km cells.
TOP_LEVEL = 5


def compute_covering_cells(
    shapes_df: DataFrame, keys: Sequence[str] = ("postcode",), level: int | Column = 0
) -> DataFrame:
    """Return the cells covering each shape, with `contained` and `centre_inside` flags."""
    is_contained = F.abs(F.col("overlap_km2") - cell_side_km(level) ** 2) <= SLIVER_KM2
    return (
        rasterise(shapes_df, keys, level)
        .filter(F.col("overlap_km2") > SLIVER_KM2)
        .select(
            *keys,
            "ix",
            "iy",
            "overlap_km2",
            is_contained.alias("contained"),
            "centre_inside"
        )
    )


def compact(postcode_cells_df: DataFrame, top_level: int = TOP_LEVEL) -> DataFrame:
    """Compact each postcode's covering by replacing every complete block of cells with its ancestor cell.

    Blocks never cross a top-level cell boundary, so one shuffle by postcode and top-level cell serves
    all levels, and each group is bounded by the size of that cell.
    """
    partition_keys = ["postcode", "top_ix", "top_iy"]

    def is_complete_block(level: int) -> Column:
        block_window = Window.partitionBy(
            *partition_keys, F.shiftright("ix", level), F.shiftright("iy", level)
        )
        return (F.count("*").over(block_window) == 4**level).cast("int")

    compacted_level = sum(
        (is_complete_block(level) for level in range(1, top_level + 1)), F.lit(0)
    )
    return (
        postcode_cells_df.withColumns(
            {
                "top_ix": F.shiftright("ix", top_level),
                "top_iy": F.shiftright("iy", top_level),
            }
        )
        .repartition(*partition_keys)
        .withColumn("cell_level", compacted_level)
        .groupBy(*partition_keys, "cell_level", *ancestor_cell("cell_level"))
        .agg(F.sum("overlap_km2").alias("overlap_km2"))
        .drop("top_ix", "top_iy")
    )


def compare_resolutions(
    shapes_df: DataFrame, levels: Sequence[int] = range(5)
) -> DataFrame:
    """Return cell counts and postcode coverage statistics for each grid level."""
    exploded_levels = F.explode(F.lit(list(levels))).alias("cell_level")
    cells_df = materialize(
        compute_covering_cells(
            shapes_df.select("*", exploded_levels),
            ["postcode", "cell_level"],
            F.col("cell_level"),
        ).select("cell_level", "postcode", "ix", "iy")
    )
    aggregate_dfs = [
        cells_df.groupBy("cell_level", "ix", "iy").agg(F.count("*").alias("in_cell")),
        cells_df.groupBy("cell_level", "postcode").agg(
            F.count("*").alias("of_postcode")
        ),
        shapes_df.agg(F.sum("area_km2").alias("land_km2")).select("*", exploded_levels),
    ]
    cell_km2 = cell_side_km(F.col("cell_level")) ** 2
    return (
        union_by_name(aggregate_dfs)
        .groupBy("cell_level")
        .agg(
            F.expr("coalesce(sum(in_cell), 0) AS pieces"),
            F.count("in_cell").alias("cells"),
            F.count_if(F.col("in_cell") > 1).alias("shared_cells"),
            F.count_if(F.col("of_postcode") == 1).alias("single_cell_postcodes"),
            F.max("of_postcode").alias("max_cells_per_postcode"),
            F.try_divide(F.sum("in_cell") * cell_km2, F.max("land_km2")).alias(
                "cover_ratio"
            ),
        )
    )
