"""Tests for named queries with exact results, using SQL or Python reference implementations."""

import pytest

from gridlake.plans import statements
from gridlake.plans.catalogue import QUERIES
from tests import plain_spatial
from tests.support import connect_duckdb, started

STATEMENTS = statements.load()


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    with started(
        request, lambda name: QUERIES[name](spark, data_dir).toArrow()
    ) as running_queries:
        yield running_queries


@pytest.fixture(scope="module")
def plain(data_dir):
    return plain_spatial.SpatialReferenceQueries(data_dir)


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
