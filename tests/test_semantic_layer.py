"""Tests for the semantic layer's published views."""

from gridlake.semantic import views
from gridlake.semantic.certified import VIEWS


def test_every_view_and_column_has_a_description(spark, lake):
    views.publish_views(lake)
    for view in VIEWS:
        qualified_name = f"{lake.prefix}gold.{view.name}"
        assert spark.catalog.getTable(qualified_name).description == view.comment
        assert [
            column.description for column in spark.catalog.listColumns(qualified_name)
        ] == [field.meaning for field in view.fields]
