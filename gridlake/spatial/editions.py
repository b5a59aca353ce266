"""Map postcodes between boundary editions. Mixing editions silently misallocates capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.cleaning.census import CURRENT_EDITION, OLD_EDITION
from gridlake.operators.components import with_components
from gridlake.operators.overlay import compute_intersection_areas
from gridlake.operators.selection import union_by_name
from gridlake.runtime.storage import materialize

# Shapes that overlap by no more than this are treated as only sharing a border.
MIN_OVERLAP_KM2 = 0.001


def align_to_current_edition(
    current_installations_df: DataFrame, crosswalk_df: DataFrame
) -> DataFrame:
    """Return capacity per current-edition postcode and technology, preserving totals.

    Capacity under an old postcode is allocated by crosswalk weight. If the postcode has no
    crosswalk entry, its capacity stays under the old code as `unmatched_kw`.
    """
    totals_df = current_installations_df.groupBy(
        "postcode", "technology", "edition"
    ).agg(F.expr("coalesce(sum(capacity_kw), 0D) AS kw"))
    weight_totals_df = crosswalk_df.groupBy("old_postcode").agg(
        F.sum("weight").alias("all_weights")
    )
    shares_df = crosswalk_df.join(weight_totals_df, "old_postcode").selectExpr(
        "old_postcode AS postcode",
        f"{OLD_EDITION} AS edition",
        "new_postcode",
        "weight / all_weights AS share",
    )
    return (
        totals_df.join(shares_df, ["postcode", "edition"], "left")
        .groupBy(F.coalesce("new_postcode", "postcode").alias("postcode"), "technology")
        .agg(
            F.expr(f"sum(if(edition = {OLD_EDITION}, 0D, kw)) AS native_kw"),
            F.expr("sum(kw * coalesce(share, 0D)) AS moved_kw"),
            F.expr(
                f"sum(if(edition = {OLD_EDITION} AND share IS NULL, kw, 0D)) AS unmatched_kw"
            ),
        )
        .withColumn("total_kw", F.expr("native_kw + moved_kw + unmatched_kw"))
    )


def find_unmatched_postcodes(
    current_installations_df: DataFrame,
    shapes_df: DataFrame,
    crosswalk_df: DataFrame,
    blocks_df: DataFrame,
) -> DataFrame:
    """Return installation postcodes missing a shape, crosswalk entry or dwellings, one row per `problem`."""
    checks_sql = f"""array_compact(array('no_shape', CASE edition
        WHEN {OLD_EDITION} THEN 'no_link' WHEN {CURRENT_EDITION} THEN 'no_dwellings' END))"""
    required_checks_df = (
        current_installations_df.groupBy("edition", "postcode")
        .agg(F.count("*").alias("figures"), F.sum("capacity_kw").alias("capacity_kw"))
        .selectExpr("*", f"explode({checks_sql}) AS problem")
    )
    passed_checks_df = union_by_name(
        [
            shapes_df.filter("layer = 'postcode'").selectExpr(
                "edition", "area_code AS postcode", "'no_shape' AS problem"
            ),
            crosswalk_df.selectExpr(
                f"{OLD_EDITION} AS edition",
                "old_postcode AS postcode",
                "'no_link' AS problem",
            ),
            blocks_df.filter("dwellings > 0").selectExpr(
                f"{CURRENT_EDITION} AS edition", "postcode", "'no_dwellings' AS problem"
            ),
        ]
    )
    return required_checks_df.join(
        passed_checks_df.distinct(), passed_checks_df.columns, "left_anti"
    )


def build_overlay_crosswalk(
    old_shapes_df: DataFrame, new_shapes_df: DataFrame
) -> DataFrame:
    """Build an area-weighted crosswalk: each old/new postcode intersection as a share of both areas."""
    return (
        compute_intersection_areas(
            old_shapes_df, "old_postcode", new_shapes_df, "new_postcode"
        )
        .filter(F.col("overlap_km2") > MIN_OVERLAP_KM2)
        .join(
            old_shapes_df.selectExpr("old_postcode", "area_km2 AS old_km2"),
            "old_postcode",
        )
        .join(
            new_shapes_df.selectExpr("new_postcode", "area_km2 AS new_km2"),
            "new_postcode",
        )
        .selectExpr(
            "old_postcode",
            "new_postcode",
            "overlap_km2",
            "try_divide(overlap_km2, old_km2) AS old_share",
            "try_divide(overlap_km2, new_km2) AS new_share",
        )
    )


def find_change_groups(crosswalk_df: DataFrame) -> DataFrame:
    """Find the smallest groups of old and new postcodes that cover the same area in both editions.

    Groups are the connected components of the crosswalk. Each new code is represented by its minimum
    old code, so the graph contains only old codes, and the many simple renames and splits add no edges.
    """
    min_old_codes_df = crosswalk_df.groupBy("new_postcode").agg(
        F.min("old_postcode").alias("lowest_old")
    )
    mappings_df = materialize(
        crosswalk_df.join(min_old_codes_df, "new_postcode").drop("weight")
    )
    edges_df = mappings_df.filter("old_postcode != lowest_old").select(
        "old_postcode", "lowest_old"
    )
    postcodes_df = mappings_df.selectExpr(
        f"""stack(2,
        {OLD_EDITION}, old_postcode, old_postcode,
        {CURRENT_EDITION}, new_postcode, lowest_old) AS (edition, postcode, old_code)"""
    )
    members_df = materialize(
        with_components(postcodes_df.distinct(), "old_code", edges_df)
    )
    component_sizes_df = members_df.groupBy("component").agg(
        F.count_if(F.col("edition") == OLD_EDITION).alias("old_codes"),
        F.count_if(F.col("edition") == CURRENT_EDITION).alias("new_codes"),
    )
    return members_df.join(component_sizes_df, "component").selectExpr(
        "edition",
        "postcode",
        "component AS group_code",
        "old_codes",
        "new_codes",
        """CASE WHEN old_codes = 1 THEN if(new_codes = 1, 'one_to_one', 'split')
            ELSE if(new_codes = 1, 'merged', 'redrawn') END AS change_kind""",
    )
