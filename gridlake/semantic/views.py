"""Publish metrics and trusted queries as commented views in the gold schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.selection import union_by_name
from gridlake.semantic.certified import VIEWS, MetricView
from gridlake.semantic.questions import TRUSTED_QUERIES, TrustedQuery
from gridlake.sources.lakehouse import Lakehouse, quote_sql_string


def publish_views(
    lake: Lakehouse,
    views: Sequence[MetricView] = VIEWS,
    queries: Sequence[TrustedQuery] = TRUSTED_QUERIES,
) -> None:
    """Create one view per metric grain and one `answer_<name>` view per trusted query.

    The views are not materialized, so they reflect every refresh of the curated tables.
    """
    for view in views:
        columns = ", ".join(f"{field.sql} AS {field.name}" for field in view.fields)
        column_comments = {field.name: field.meaning for field in view.fields}
        sql = f"SELECT {columns} FROM {lake.name(view.source)} GROUP BY ALL"
        _create(lake, view.name, view.comment, column_comments, sql)
    qualified_names = {view.name: _gold_view_name(lake, view.name) for view in views}
    for query in queries:
        column_comments = {
            "subject": "What the value is about",
            "period": "The day, or the first day of the month or year; null for all time",
            "value": f"The answer ({query.unit})",
        }
        sql = f"""SELECT string(subject) AS subject, date(period) AS period, double(value) AS value
            FROM ({query.sql.format_map(qualified_names)}) AS answer(subject, period, value)"""
        _create(lake, f"answer_{query.name}", query.question, column_comments, sql)


def run_trusted_queries(
    lake: Lakehouse, queries: Sequence[TrustedQuery] = TRUSTED_QUERIES
) -> DataFrame:
    """Run the published queries and union their results, labelling each row with its question and unit."""
    return union_by_name(
        lake.spark.table(_gold_view_name(lake, f"answer_{query.name}")).select(
            F.lit(query.name).alias("question_id"),
            F.lit(query.question).alias("question"),
            "*",
            F.lit(query.unit).alias("unit"),
        )
        for query in queries
    )


def _gold_view_name(lake: Lakehouse, view: str) -> str:
    return f"{lake.prefix}gold.{view}"


def _create(
    lake: Lakehouse,
    view: str,
    comment: str,
    column_comments: Mapping[str, str],
    sql: str,
) -> None:
    columns = ", ".join(
        f"{name} COMMENT {quote_sql_string(text)}"
        for name, text in column_comments.items()
    )
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {_gold_view_name(lake, view)} ({columns}) COMMENT {quote_sql_string(comment)} AS {sql}"
    )
