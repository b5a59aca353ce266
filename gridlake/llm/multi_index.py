"""Approximate nearest neighbours with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, so K centroids per half give K² cells. A query
probes cells in order of the summed distance to their two centroids, and their entries are reranked
by exact distance. The number of cells to probe depends on the data, so it is tuned against a
brute-force search when the index is built.

Cells are stored in blocks of roughly equal size; a large cell spans multiple blocks. Queries are
split into batches of bounded size (the `wave` column). Each task reranks one block for the queries
in one batch that probe it.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice, repeat
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.batches import to_matrix
from gridlake.llm.relational import deduplicate_by_key, get_shuffle_partitions
from gridlake.operators.selection import top_k
from gridlake.runtime.storage import materialize
from gridlake.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_ENTRIES_PER_CELL = 8
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 12
_ROWS_PER_BATCH = 4096
_PAIRS_PER_BATCH = 2**20
_VALUES_PER_TASK = 2**22
_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double, cell bigint"


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Index `vectors` for the target `recall` and search for `queries`. Both have columns (vec_id, embedding).

    Returns `query_id`, `rank` (one-based), `vec_id` and `score`, the exact Euclidean distance. Ties
    are broken by lowest id, and a query never matches its own id. Vectors are skipped if they are
    null or zero, contain a null or non-finite component, or don't have the table's most common
    dimension. Other columns are ignored. Null and duplicate ids are handled by `deduplicate_by_key`.
    """
    return MultiIndex.build(vectors, k, recall).search(queries, k)


@dataclass(frozen=True)
class Codebooks:
    """The centroids of the two halves. Cell i * len(right) + j pairs left centroid i with right centroid j."""

    left: np.ndarray
    right: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Codebooks":
        return cls(
            *(
                _fit_kmeans(half, n_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def width(self) -> int:
        return self.left.shape[1] + self.right.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.array_split(vectors, 2, axis=1)
        return _assign_to_centroids(left, self.left) * len(
            self.right
        ) + _assign_to_centroids(right, self.right)

    def distances(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of the vector to its centroids."""
        left, right = np.array_split(vector, 2)
        return np.square(self.left - left).sum(axis=1), np.square(
            self.right - right
        ).sum(axis=1)

    def summed(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        left_dists, right_dists = self.distances(vector)
        return (
            left_dists[cells // len(right_dists)]
            + right_dists[cells % len(right_dists)]
        )

    def traverse(self, vector: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield each cell and its summed distance, nearest first. The heap holds the next pair of each active row."""
        left_dists, right_dists = self.distances(vector)
        rows = np.argsort(left_dists, kind="stable").tolist()
        columns = np.argsort(right_dists, kind="stable").tolist()
        row_dists = left_dists[rows].tolist()
        column_dists = right_dists[columns].tolist()
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            distance, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column], distance
            if column + 1 < len(columns):
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index over `entries` (block, cell, vec_id, embedding).

    `visits` is the minimum number of cells probed per query; `measured_recall` is the recall at that setting.
    """

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray
    block_rows: int
    visits: int = 1
    measured_recall: float = 1.0

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        sample_rows: int = 20_000,
        n_tuning_queries: int = 200,
        block_rows: int | None = None,
    ) -> "MultiIndex":
        """Index every vector, fitting centroids on a hash-based sample of at most `sample_rows` vectors.

        A brute-force search for the first `n_tuning_queries` sampled vectors finds the fewest cells
        to probe to reach `recall` on their `k` true neighbours. `block_rows` only affects performance.
        """
        vectors = _clean_vectors(vectors)
        dim_counts = vectors.groupBy(F.size("embedding").alias("width")).count()
        dim, n_vectors = dim_counts.orderBy(F.desc("count"), "width").first() or (0, 0)
        vectors = vectors.filter(F.size("embedding") == dim)
        sampled = vectors.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(max(n_vectors, 1))) < sample_rows
        )
        sample = (
            sampled.orderBy(F.hash("vec_id"), "vec_id").limit(sample_rows).toArrow()
        )
        n_centroids = min(isqrt(n_vectors // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS)
        codebooks = Codebooks.fit(to_matrix(sample["embedding"], dim), n_centroids)

        @F.arrow_udf("bigint")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells_of(to_matrix(embeddings, dim)))

        entries = materialize(vectors.withColumn("cell", assign_cell("embedding")))
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(len(codebooks.left) * len(codebooks.right), np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        cell_starts = np.cumsum(cell_sizes) - cell_sizes
        block_rows = block_rows or min(
            _rows_per_task(dim), n_vectors // get_shuffle_partitions(vectors) + 1
        )

        @F.arrow_udf("bigint")
        def assign_block(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(
                (
                    cell_starts[cells.to_numpy()]
                    + hashes.to_numpy() % cell_sizes[cells.to_numpy()]
                )
                // block_rows
            )

        index = cls(
            codebooks,
            entries.withColumn("block", assign_block("cell", F.xxhash64("vec_id"))),
            cell_sizes,
            block_rows,
        )
        return index._tuned(sample.slice(0, n_tuning_queries), k, recall)

    def search(
        self, queries: DataFrame, k: int = 10, wave_rows: int | None = None
    ) -> DataFrame:
        """Return the `k` approximate nearest neighbours of each query; see `find_nearest_neighbours`."""
        codebooks = self.codebooks
        dim = self.codebooks.width
        queries = _clean_vectors(queries).filter(F.size("embedding") == dim)
        n_batches = queries.count() // (wave_rows or _rows_per_task(dim)) + 1
        probes = materialize(
            self._probes(queries, k).withColumn(
                "wave", F.pmod(F.xxhash64("query_id"), n_batches)
            )
        )
        candidates = self.entries.join(
            probes.select("block", "wave").distinct(), "block"
        )

        def rerank(query_batch: pa.Table, entries: pa.Table) -> pa.Table:
            block = _IndexBlock(entries, dim)
            vectors = to_matrix(query_batch["query"], dim)
            cells, cell_indices = np.unique(block.cells, return_inverse=True)
            candidate_masks = (
                (codebooks.summed(vector, cells) <= max_distance)[cell_indices]
                for vector, max_distance in zip(
                    vectors, query_batch["reach"].to_numpy()
                )
            )
            return pa.Table.from_batches(
                block.nearest(
                    query_batch["query_id"].to_numpy(), vectors, k, candidate_masks
                )
            )

        block_queries = probes.selectExpr(
            "block AS asked_block", "wave AS asked_wave", "query_id", "query", "reach"
        )
        cogrouped = block_queries.groupBy("asked_block", "asked_wave").cogroup(
            candidates.groupBy("block", "wave")
        )
        return _rank_top_k(cogrouped.applyInArrow(rerank, _SCORED_SCHEMA), k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _probes(self, queries: DataFrame, k: int) -> DataFrame:
        """Return one row per query and probed block. `reach`, the distance to the last probed cell, is the cutoff."""
        codebooks = self.codebooks
        cell_sizes = self.cell_sizes
        block_rows = self.block_rows
        min_probes = self.visits

        def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ends = np.cumsum(cell_sizes).tolist()
            sizes = cell_sizes.tolist()
            for batch in batches:
                for row, vector in enumerate(
                    to_matrix(batch["embedding"], codebooks.width)
                ):
                    blocks, n_candidates = set(), 0
                    for n_probed, (cell, distance) in enumerate(
                        codebooks.traverse(vector), 1
                    ):
                        if sizes[cell]:
                            n_candidates += sizes[cell]
                            blocks.update(
                                range(
                                    (ends[cell] - sizes[cell]) // block_rows,
                                    ceil(ends[cell] / block_rows),
                                )
                            )
                        if n_probed >= min_probes and n_candidates > k:
                            break
                    # Add a tolerance so the last cell stays within the cutoff on a machine that rounds differently.
                    max_distances = np.full(len(blocks), distance * (1 + 1e-12))
                    columns = [
                        *batch.take([row] * len(blocks)).columns,
                        sorted(blocks),
                        max_distances,
                    ]
                    yield pa.record_batch(
                        columns, ["query_id", "query", "block", "reach"]
                    )

        vector_type = queries.schema["embedding"].dataType.simpleString()
        return queries.mapInArrow(
            probe, f"query_id bigint, query {vector_type}, block bigint, reach double"
        )

    def _tuned(self, tuning_queries: pa.Table, k: int, recall: float) -> "MultiIndex":
        dim = self.codebooks.width
        query_ids = tuning_queries["vec_id"].to_numpy()
        query_vectors = to_matrix(tuning_queries["embedding"], dim)

        def search_brute_force(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _IndexBlock(batch, dim).nearest(
                    query_ids, query_vectors, k, repeat(np.ones(len(batch), bool))
                )

        ground_truth = _rank_top_k(
            self.entries.drop("block").mapInArrow(search_brute_force, _SCORED_SCHEMA), k
        )
        vectors_by_id = dict(zip(query_ids, query_vectors))
        required_probes = []
        for query_id, cells in (
            ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
        ):
            cell_dists = np.add.outer(
                *self.codebooks.distances(vectors_by_id[query_id])
            ).ravel()
            required_probes += [
                np.count_nonzero(cell_dists <= cell_dists[cell]) for cell in cells
            ]
        if not required_probes:
            return self
        min_probes = int(np.quantile(required_probes, recall, method="higher"))
        return replace(
            self,
            visits=min_probes,
            measured_recall=float(np.mean(np.array(required_probes) <= min_probes)),
        )


class _IndexBlock:
    """A block of index entries held in memory by one task."""

    def __init__(self, entries: pa.Table | pa.RecordBatch, width: int):
        self.ids = entries["vec_id"].to_numpy()
        self.cells = entries["cell"].to_numpy()
        self.vectors = to_matrix(entries["embedding"], width)

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        candidate_masks: Iterator[np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's `k` nearest entries within its mask, scoring a bounded number of pairs per batch."""
        batch_size = _PAIRS_PER_BATCH // (len(self.ids) + 1) + 1
        for start in range(0, len(queries), batch_size):
            ids = query_ids[start : start + batch_size]
            vectors = queries[start : start + batch_size]
            masks = np.stack(list(islice(candidate_masks, len(ids)))) & (
                self.ids != ids[:, None]
            )
            rows, scores = zip(
                *map(
                    self._exact, vectors, self._shortlists(vectors, masks, k), repeat(k)
                )
            )
            top_rows = np.concatenate(rows)
            yield pa.record_batch(
                [
                    np.repeat(ids, list(map(len, rows))),
                    self.ids[top_rows],
                    np.concatenate(scores),
                    self.cells[top_rows],
                ],
                ["query_id", "vec_id", "score", "cell"],
            )

    def _shortlists(
        self, queries: np.ndarray, masks: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Prune each query's candidates to the rows that could be in its top `k`, using one matrix product.

        The product is less precise than direct subtraction, so all rows within its rounding error are kept.
        """
        rows = np.flatnonzero(masks.any(axis=0))
        masks = masks.take(rows, axis=1)
        if len(rows) > k:
            vectors = self.vectors[rows]
            norms = np.einsum("ij,ij->i", vectors, vectors)
            approx_scores = np.where(masks, norms - 2 * queries @ vectors.T, np.inf)
            tolerance = (
                16
                * (queries.shape[1] + 2)
                * np.spacing(np.square(queries).sum(axis=1) + norms.max())
            )
            masks &= ~(
                approx_scores
                > (np.partition(approx_scores, k - 1, axis=1)[:, k - 1] + tolerance)[
                    :, None
                ]
            )
        return (rows[mask] for mask in masks)

    def _exact(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        diffs = self.vectors[rows] - query
        scores = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        top_indices = np.lexsort([self.ids[rows], scores])[:k]
        return rows[top_indices], scores[top_indices]


def _rows_per_task(width: int) -> int:
    """Return the row budget for an index block or query batch. Larger sizes reduce replication of both.

    An entry's id and results are budgeted as 64 extra vector components.
    """
    return _VALUES_PER_TASK // (width + 64) + 1


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    return deduplicate_by_key(valid_vectors, "vec_id", "embedding")


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    return top_k(scored, ["query_id"], ["score", "vec_id"], k, "rank")


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    distinct_points = (
        np.unique(points, axis=0) if points.size else np.zeros((1, points.shape[1]))
    )
    centroids = np.random.default_rng(0).permutation(distinct_points)[:n_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_to_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    norms = np.square(centroids).sum(axis=1)
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    )
