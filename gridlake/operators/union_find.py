"""Partition-local graph contraction using union-find."""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridlake.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Bounds task memory: one million edges per chunk at Spark's default Arrow batch size.
_BATCHES_PER_CHUNK = 100


def link_to_lowest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each chunk's edges (`node`, `parent`) to point to the smallest node in their connected component."""
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
        nodes = endpoints.unique().sort()
        roots = _find_roots(
            len(nodes), *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        )
        non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_root_idx), nodes.take(roots[non_root_idx])],
            schema=edges.schema,
        )


def _find_roots(node_count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(node_count)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots
