"""Flatten nested service responses.

A response nests series (one per metric), results (one per region, or region and fuel) and points. The
region and fuel appear only in a result's name: `<metric>_<region>` or `<metric>_<region>|<fuel>`.
Metric names can contain underscores, so each result name is parsed using its series' metric as the prefix.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.values import finite
from gridlake.operators.selection import union_by_name
from gridlake.sources.datasets import DATASETS, DEMAND, POWER
from gridlake.sources.service import HTTP_OK

RANGE_KEY = ["network_code", "date_start", "date_end"]

_NAME_ERROR_SQL = """CASE
    WHEN startswith(result_name, metric || '_') IS NOT TRUE THEN 'no_prefix'
    WHEN dataset = 'power' AND NOT contains(label, '|') THEN 'no_pipe'
END"""


def filter_successful(replies: DataFrame) -> DataFrame:
    is_known_dataset = F.col("dataset").isin([dataset.name for dataset in DATASETS])
    return replies.filter((F.col("http_status") == HTTP_OK) & is_known_dataset)


def get_complete_ranges(replies: DataFrame) -> DataFrame:
    """Return the ranges that have a successful response for every dataset.

    `<dataset>_response` is the ID of the latest successful response. The `series` column is not read.
    """
    response_cols = [f"{dataset.name}_response" for dataset in DATASETS]
    sort_key = F.struct("fetched_utc", "response_id")
    latest_response_ids = [
        F.max(F.when(F.col("dataset") == dataset.name, sort_key))["response_id"].alias(
            column
        )
        for dataset, column in zip(DATASETS, response_cols, strict=True)
    ]
    return (
        filter_successful(replies)
        .groupBy(*RANGE_KEY)
        .agg(*latest_response_ids)
        .dropna(subset=response_cols)
    )


def explode_results(
    replies: DataFrame, by: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Return one row per result, with `label` (its name without the metric prefix) and `fault` (any name error)."""
    return (
        filter_successful(replies)
        .select(*by, "dataset", F.posexplode("series").alias("series_index", "one"))
        .selectExpr(
            "*", "one.metric", "posexplode(one.results) AS (result_index, result)"
        )
        .filter("result IS NOT NULL")
        .selectExpr(
            *by,
            "dataset",
            "metric",
            "series_index + 1 AS series_no",
            "result_index + 1 AS result_no",
            "result.result_name",
            "result.points",
            "substr(result.result_name, length(metric) + 2) AS label",
        )
        .withColumn("fault", F.expr(_NAME_ERROR_SQL))
    )


def find_malformed_results(replies: DataFrame) -> DataFrame:
    """Return the results dropped for malformed names, with the number of points lost from each."""
    return (
        explode_results(replies)
        .filter("fault IS NOT NULL")
        .selectExpr(
            "response_id",
            "series_no",
            "result_no",
            "dataset",
            "metric",
            "result_name",
            "fault AS reason",
            "bigint(coalesce(array_size(array_compact(points)), 0)) AS points_lost",
        )
    )


def explode_points(
    replies: DataFrame, by: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Explode results with valid names into one row per point, keeping null readings and duplicates."""
    return (
        explode_results(replies, by)
        .filter("fault IS NULL")
        .selectExpr("*", "posexplode(points) AS (point_index, point)")
        .filter("point IS NOT NULL")
        .select(
            *by,
            "dataset",
            "metric",
            "label",
            F.struct("series_no", "result_no", "point_index").alias("position"),
            F.col("point.ts").alias("interval_text"),
            finite("point.reading").alias("reading"),
        )
    )


def power_records(
    replies: DataFrame, by: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Return one power record per point, splitting the label on its first pipe. Timestamps are left unparsed."""
    return explode_points(
        replies.filter(F.col("dataset") == POWER.name), by
    ).selectExpr(
        *by,
        "metric",
        "substring_index(label, '|', 1) AS network_region",
        "substr(label, instr(label, '|') + 1) AS fueltech",
        "interval_text",
        "reading AS power",
    )


def demand_records(
    replies: DataFrame, by: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Pivot to one record per region and timestamp string, keeping each metric's last reading even if null."""
    last_readings = [
        F.max_by("reading", F.when(F.col("metric") == metric, F.col("position"))).alias(
            metric
        )
        for metric in DEMAND.values
    ]
    return (
        explode_points(replies.filter(F.col("dataset") == DEMAND.name), by)
        .groupBy(*by, F.col("label").alias("network_region"), "interval_text")
        .agg(*last_readings)
    )


def extract_records(
    replies: DataFrame, by: Sequence[str] = ("response_id",)
) -> DataFrame:
    """Union the power and demand records, tagged with a `dataset` column."""
    return union_by_name(
        flatten(replies, by).select(
            *by, F.lit(dataset.name).alias("dataset"), *dataset.columns
        )
        for dataset, flatten in ((POWER, power_records), (DEMAND, demand_records))
    )
