from dataclasses import replace

import numpy as np
import pytest

from gridlake.llm.multi_index import Codebooks, MultiIndex, find_nearest_neighbours
from tests.llm import plain
from tests.llm.corpus import with_clashing_columns
from tests.support import (
    INFINITY,
    NAN,
    assert_tables_equal,
    make_df,
    collect_sorted_rows,
)


def table(spark, rows):
    return make_df(spark, "vec_id bigint, embedding array<double>", rows)


def test_traverse_visits_each_cell_once_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    vector = rng.normal(size=5)
    cell_distances = np.add.outer(*codebooks.distances(vector))
    assert list(codebooks.traverse(vector)) == [
        (cell, cell_distances.flat[cell])
        for cell in np.argsort(cell_distances, axis=None)
    ]


def test_clustered_vectors_need_few_probes_and_skewed_cell_is_split_across_blocks(
    spark,
):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(60, 16)), 50, axis=0) + 0.2 * rng.normal(
        size=(3000, 16)
    )
    points[2000:] = points[2000]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items())
    index = MultiIndex.build(vectors_df, sample_rows=1500, block_rows=200)
    assert index.visits < len(index.cell_sizes) / 10
    assert index.entries.count() == 3000
    assert (
        max(
            count
            for _, count in collect_sorted_rows(index.entries.groupBy("block").count())
        )
        < 300
    )

    neighbours = collect_sorted_rows(
        index.search(vectors_df.filter("vec_id % 30 = 0"), wave_rows=40),
        "query_id",
        "vec_id",
        "score",
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 30)
        for _, vec_id in plain.nearest(vectors, query_id)
    }
    assert len(ground_truth & {row[:2] for row in neighbours}) >= 0.9 * len(
        ground_truth
    )
    assert [row[2] for row in neighbours] == pytest.approx(
        [np.linalg.norm(points[a] - points[b]) for a, b, _ in neighbours]
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = {
        0: [1.0, 0.0, 0.0],
        5: [0.0, 1.0, 0.0],
        3: [0.0, 0.0, 1.0],
        4: [1.0, 0.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [NAN, 1.0, 1.0],
        [1.0, -INFINITY, 1.0],
        [1.0, 2.0],
    ]
    dirty_rows = [
        *valid_vectors.items(),
        (0, valid_vectors[0]),
        (None, valid_vectors[0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_clashing_columns(table(spark, dirty_rows))
    expected = [
        (query_id, rank, vec_id, score)
        for query_id in valid_vectors
        for rank, (score, vec_id) in enumerate(
            plain.nearest(valid_vectors, query_id), 1
        )
    ]
    assert_tables_equal(find_nearest_neighbours(vectors_df, vectors_df), expected)


def test_ranks_nearly_identical_vectors_without_precision_loss(spark):
    vectors = dict(
        enumerate(
            (1e9 + np.random.default_rng(2).integers(0, 4, size=(300, 6))).tolist()
        )
    )
    vectors_df = table(spark, vectors.items())
    index = MultiIndex.build(vectors_df, block_rows=300)
    exhaustive_index = replace(index, visits=len(index.cell_sizes))
    expected = [
        (query_id, rank, vec_id, score)
        for query_id in range(0, 300, 10)
        for rank, (score, vec_id) in enumerate(plain.nearest(vectors, query_id), 1)
    ]
    assert_tables_equal(
        exhaustive_index.search(vectors_df.filter("vec_id % 10 = 0")), expected
    )


def test_single_one_dimensional_vector_has_no_neighbours(spark):
    vectors_df = table(spark, [(0, [1.0])])
    assert find_nearest_neighbours(vectors_df, vectors_df).isEmpty()
