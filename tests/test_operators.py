"""Tests that compare the generic DataFrame operators with brute-force results."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.operators.clustering import run_kmeans
from gridlake.operators.components import with_components
from gridlake.operators.expectations import (
    Expectation,
    ExpectationFailed,
    enforce_expectations,
    validate_primary_key,
)
from gridlake.operators.regression import fit_ridge
from gridlake.operators.selection import get_latest_records, null_safe_anti_join
from gridlake.operators.sequences import merge_spans, rank_distinct_values
from tests import plain_geometry
from tests.support import (
    assert_tables_equal,
    parse_datetime,
    make_df,
    collect_sorted_rows,
)


def test_get_latest_records_returns_whole_row_including_nulls(spark):
    rows = [("a", 1, 9.0), ("a", 2, None), (None, 1, None), (None, 1, 3.0)]
    latest_df = get_latest_records(
        make_df(spark, "key string, version int, value double", rows),
        ["key"],
        ["version", "value"],
    )
    assert collect_sorted_rows(latest_df) == [(None, 1, 3.0), ("a", 2, None)]


def test_null_safe_anti_join_matches_null_keys(spark):
    incoming_df, existing_df = (
        make_df(spark, "a int", rows)
        for rows in ([(None,), (1,), (2,)], [(None,), (1,)])
    )
    assert collect_sorted_rows(
        null_safe_anti_join(incoming_df, existing_df, ["a"])
    ) == [(2,)]


def test_ranks_are_exact_across_magnitudes_and_ties(spark):
    rng = Random(1)
    values = [rng.choice([-1, 1]) * 10 ** rng.uniform(-3, 3) for _ in range(300)]
    values += [0.0] * 200 + [1e300, -1e300, 5.0, 5.0000001]
    ranks_df = rank_distinct_values(
        make_df(spark, "key int, v double", [(1, v) for v in [*values, None]]),
        ["key"],
        "v",
    )
    assert_tables_equal(
        ranks_df,
        [
            (1, v, values.count(v), sum(x < v for x in values), len(values))
            for v in set(values)
        ],
    )


def test_merges_adjacent_and_nested_spans(spark):
    spans = [(1, 0, 10), (1, 1, 2), (1, 5, 6), (1, 10, 11), (1, 12, 13), (2, 0, 1)]
    merged_df = merge_spans(
        make_df(spark, "key int, a int, b int", spans), ["key"], "a", "b", F.count("*")
    )
    assert collect_sorted_rows(merged_df) == [
        (1, 0, 11, 4),
        (1, 12, 13, 1),
        (2, 0, 1, 1),
    ]


@pytest.mark.parametrize(
    ("node_type", "name"), [("bigint", int), ("string", "n{}".format)]
)
def test_connected_components_resolve_long_paths_across_partitions(
    spark, node_type, name
):
    nodes = [name(number) for number in Random(3).sample(range(-600, 600), 1200)]
    edges = [*pairwise(nodes[:700]), *((nodes[700], leaf) for leaf in nodes[701:1100])]
    edges += [(nodes[1100], nodes[1100]), *edges[:5]]
    actual_df = with_components(
        make_df(spark, f"node {node_type}", zip(nodes)),
        "node",
        make_df(spark, f"a {node_type}, b {node_type}", edges),
        partitions=6,
    )
    components = plain_geometry.find_connected_components(nodes, edges)
    assert_tables_equal(
        actual_df,
        [
            (node, min_node)
            for component in components
            for min_node in [min(component)]
            for node in component
        ],
    )


def test_ridge_recovers_coefficients_per_group_and_handles_single_row_group(spark):
    features = np.random.default_rng(5).normal(size=(200, 2)).tolist()
    rows = [
        (slope, a, b, 7.0, 1 + slope * a - 3 * b)
        for slope in (2, 5)
        for a, b in features
    ]
    train_df = make_df(
        spark,
        "key int, a double, b double, flat double, y double",
        [*rows, (0, 1.0, 1.0, 7.0, 4.0)],
    )
    fits = collect_sorted_rows(
        fit_ridge(train_df, ["key"], ["a", "b", "flat"], "y", penalty=0.0)
    )
    expected = [[4, 0, 0, 0], [1, 2, -3, 0], [1, 5, -3, 0]]
    np.testing.assert_allclose([weights for _, weights, _ in fits], expected, atol=1e-3)
    assert max(residual for *_, residual in fits) < 1e-3


@pytest.mark.parametrize(
    ("values", "clusters"),
    [([0.1] * 50 + [1.0, 2.0, 9.0], 4), ([0.1] * 9 + [0.7] * 3, 2)],
)
def test_kmeans_has_empty_clusters_only_with_fewer_than_k_distinct_vectors(
    spark, values, clusters
):
    vectors_df = make_df(
        spark, "vector array<double>", [([value, 0.0],) for value in values]
    )
    assignments = collect_sorted_rows(
        run_kmeans(vectors_df, "vector", 2, F.lit(0), k=4), "cluster_id", "distance"
    )
    assert len({cluster_id for cluster_id, _ in assignments}) == clusters
    assert max(distance for _, distance in assignments) < 1e-9


def test_expectations_warn_drop_or_fail_and_treat_null_as_violation(spark):
    df = make_df(spark, "v int", [(None,), (1,), (5,)])
    valid_df, results_df = enforce_expectations(
        df, [Expectation("positive", "v > 0", "drop"), Expectation("small", "v < 3")]
    )
    assert collect_sorted_rows(valid_df) == [(1,), (5,)]
    assert collect_sorted_rows(results_df) == [
        ("positive", "drop", 2, 1, False),
        ("small", "warn", 1, 2, False),
    ]
    with pytest.raises(ExpectationFailed, match="positive"):
        enforce_expectations(df, [Expectation("positive", "v > 0", "fail")])
    with pytest.raises(ValueError, match="action"):
        Expectation("positive", "v > 0", "ignore")


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [([], "empty"), ([(None,)], "1 null"), ([(1,), (1,)], "1 repeated")],
)
def test_rejects_invalid_primary_key(spark, rows, complaint):
    with pytest.raises(ExpectationFailed, match=complaint):
        validate_primary_key(make_df(spark, "key int", rows), ["key"], "the table")
