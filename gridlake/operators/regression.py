"""Per-group ridge regression.

Spark aggregates each group to its sufficient statistics (sums and cross products), whose size is
independent of the row count. Only the small system of normal equations is solved in Python.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.runtime.storage import materialize
from gridlake.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)


def fit_ridge(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression per group and return its `weights` (intercept first) and `residual_sd`.

    Features and target must not be null. The penalty applies to standardised features and acts as
    that many pseudo-observations, so a group with little data is shrunk towards its mean.
    """
    terms = ["1D", *features, target]
    cross_products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    sums = df.groupBy(*keys).agg(F.expr(f"array({cross_products}) AS sums"))
    schema = sums.selectExpr(*keys, "sums AS weights", "sums[0] AS residual_sd").schema
    return materialize(
        sums.mapInArrow(partial(_solve_ridge_batches, len(terms), penalty), schema)
    )


def predict(features: Sequence[str]) -> Column:
    """Return the prediction for rows already joined to their group's `weights`."""
    terms = (
        f"weights[{index}] * {term}" for index, term in enumerate(["1D", *features])
    )
    return F.expr(" + ".join(terms))


def _solve_ridge_batches(
    size: int, penalty: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    upper_idx = np.triu_indices(size)
    for batch in batches:
        sums = batch["sums"].flatten().to_numpy().reshape(len(batch), len(upper_idx[0]))
        gram = np.empty((len(batch), size, size))
        gram[:, upper_idx[0], upper_idx[1]] = gram[:, upper_idx[1], upper_idx[0]] = sums
        count = gram[:, 0, 0]
        means = gram[:, 0, 1:] / count[:, None]
        centred_gram = (
            gram[:, 1:, 1:]
            - count[:, None, None] * means[:, :, None] * means[:, None, :]
        )
        xx = centred_gram[:, :-1, :-1]
        xy = centred_gram[:, :-1, -1]
        yy = centred_gram[:, -1, -1]
        # The epsilon keeps the matrix non-singular when a feature has zero variance.
        ridge = penalty * np.abs(np.einsum("gii->gi", xx)) / count[:, None] + 1e-6
        slopes = np.linalg.solve(
            xx + ridge[:, :, None] * np.eye(size - 2), xy[:, :, None]
        )[:, :, 0]
        intercept = means[:, -1] - (slopes * means[:, :-1]).sum(axis=1)
        rss = (
            yy
            - 2 * (slopes * xy).sum(axis=1)
            + np.einsum("gi,gij,gj->g", slopes, xx, slopes)
        )
        residual_sd = np.sqrt(np.maximum(rss, 0) / np.maximum(count - size + 1, 1))
        weights = pa.array(
            np.column_stack([intercept, slopes]).tolist(), pa.list_(pa.float64())
        )
        output_batch = batch.drop_columns("sums").append_column("weights", weights)
        yield output_batch.append_column("residual_sd", pa.array(residual_sd))
