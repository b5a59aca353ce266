"""Audits of landed files, based on their numbered lines (`file_path`, `line_no`, `line_text`)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.csv_fields import is_number, split_fields, to_number
from gridlake.functions.values import non_empty, or_zero
from gridlake.operators.selection import union_by_name
from gridlake.sources.datasets import (
    ALL_COLUMNS,
    DATASETS,
    Dataset,
    dataset_of,
    expected_header,
    per_dataset,
)

_IS_DATA_LINE = r"line_no > 1 AND line_text RLIKE r'\S'"


def _filter_known_datasets(lines: DataFrame) -> DataFrame:
    return lines.withColumn("dataset", dataset_of("file_path")).filter(
        "dataset IS NOT NULL"
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no = 1 AND line_text IS NOT NULL").select(
        "file_path",
        F.col("line_text").alias("header"),
        split_fields("line_text").alias("names"),
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report header differences per power or demand file, and count lines with the wrong number of
    fields or a non-numeric measure. A positional reader would load all of these silently.
    """
    fields = F.col("fields")

    def has_invalid_number(dataset: Dataset) -> Column:
        values = [
            F.get(fields, dataset.columns.index(value)) for value in dataset.values
        ]
        return F.array_max(
            F.array(*((value != "") & ~is_number(value) for value in values))
        )

    field_count_matches = F.array_size(fields) == per_dataset(
        lambda dataset: len(dataset.columns)
    )
    line_counts = (
        _filter_known_datasets(lines)
        .withColumn("fields", F.when(F.expr(_IS_DATA_LINE), split_fields("line_text")))
        .groupBy("file_path", "dataset")
        .agg(
            F.count(fields).alias("data_lines"),
            F.count_if(~field_count_matches).alias("ragged_lines"),
            F.count_if(field_count_matches & per_dataset(has_invalid_number)).alias(
                "bad_number_lines"
            ),
        )
    )
    expected_columns = F.split(expected_header(), ",")
    header_state = (
        F.when(F.col("header").isNull(), "empty")
        .when(F.col("header") == expected_header(), "ok")
        .when(F.sort_array("names") == F.sort_array(expected_columns), "reordered")
        .otherwise("different")
    )
    missing_columns = F.coalesce(
        F.array_except(expected_columns, "names"), expected_columns
    )
    matches_schema = """header_state = 'ok' AND ragged_lines + bad_number_lines = 0
        OR header_state = 'empty' AND data_lines = 0"""
    return (
        line_counts.join(_extract_headers(lines), "file_path", "left")
        .select(
            "file_path",
            "dataset",
            header_state.alias("header_state"),
            F.array_join(missing_columns, ",").alias("missing_columns"),
            "data_lines",
            "ragged_lines",
            "bad_number_lines",
        )
        .withColumn("fits", F.expr(matches_schema))
    )


def recover_drifted_rows(lines: DataFrame) -> DataFrame:
    """Recover rows from files rejected for a header mismatch, mapping fields by name instead of position.

    A file is recoverable if its header still contains the interval and series columns.
    """
    actual_columns = F.col("names")

    def get_column_positions(dataset: Dataset) -> Column:
        header_names = dict(zip(dataset.columns, dataset.header_names, strict=True))
        return F.struct(
            *(
                F.array_position(
                    actual_columns, F.lit(header_names.get(column)).cast("string")
                ).alias(column)
                for column in ALL_COLUMNS
            )
        )

    def count_missing_keys(dataset: Dataset) -> Column:
        return F.size(
            F.array_except(F.lit(["interval", *dataset.series]), actual_columns)
        )

    recoverable_files = (
        _filter_known_datasets(_extract_headers(lines))
        .filter(
            (F.col("header") != expected_header())
            & (per_dataset(count_missing_keys) == 0)
        )
        .select(
            "file_path", "dataset", per_dataset(get_column_positions).alias("position")
        )
    )
    numeric_columns = {value for dataset in DATASETS for value in dataset.values}

    def parse_field(column: str) -> Column:
        text = F.expr(f"get(fields, int(position.{column}) - 1)")
        return (
            to_number(text) if column in numeric_columns else non_empty(text)
        ).alias(column)

    return (
        lines.filter(_IS_DATA_LINE)
        .join(recoverable_files, "file_path")
        .withColumn("fields", split_fields("line_text"))
        .select("file_path", "line_no", "dataset", *map(parse_field, ALL_COLUMNS))
    )


def reconcile_row_counts(
    lines: DataFrame, raw_tables: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Compare each file's data line count with the number of rows loaded from it into its raw table."""
    file_counts = _filter_known_datasets(
        lines.groupBy("file_path").agg(
            F.count_if(F.expr(_IS_DATA_LINE)).alias("file_rows")
        )
    )
    table_counts = [
        raw.groupBy(F.col("source_file").alias("file_path"))
        .agg(F.count("*").alias("table_rows"))
        .withColumn("dataset", F.lit(dataset.name))
        for dataset, raw in raw_tables.items()
    ]
    status = """CASE WHEN file_rows IS NULL THEN 'file_gone' WHEN file_rows = table_rows THEN 'match'
        WHEN table_rows = 0 THEN 'not_loaded' ELSE 'mismatch' END"""
    return (
        union_by_name([file_counts, *table_counts])
        .groupBy("dataset", "file_path")
        .agg(
            F.sum("file_rows").alias("file_rows"),
            or_zero(F.sum("table_rows")).alias("table_rows"),
        )
        .selectExpr("*", "file_rows - table_rows AS lost_rows", f"{status} AS status")
    )
