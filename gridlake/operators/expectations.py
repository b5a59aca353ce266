"""Named data quality expectations for rows and tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.values import is_true, or_zero
from gridlake.runtime.storage import materialize

log = logging.getLogger(__name__)

ACTIONS = ("warn", "drop", "fail")


class ExpectationFailed(RuntimeError):
    """Raised when a data quality violation must fail the job."""


@dataclass(frozen=True)
class Expectation:
    """A row-level SQL predicate. A null result counts as a violation.

    On a violation, `action` keeps the row (`warn`), filters it out (`drop`) or fails the job (`fail`).
    """

    name: str
    predicate: str
    action: str = "warn"

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"action must be one of {ACTIONS}, got {self.action!r}")

    @property
    def met(self) -> Column:
        return is_true(F.expr(self.predicate))


def evaluate_expectations(
    df: DataFrame,
    expectations: Sequence[Expectation],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count the rows that `passed` and `failed` each expectation per `by` group, in a single pass.

    For pre-aggregated input, `weight` names the column holding each row's record count.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    result_structs = [
        F.struct(
            F.lit(expectation.name).alias("expectation"),
            F.lit(expectation.action).alias("action"),
            or_zero(F.sum(F.when(expectation.met, row_weight))).alias("passed"),
            or_zero(F.sum(F.when(~expectation.met, row_weight))).alias("failed"),
        )
        for expectation in expectations
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*result_structs).alias("outcomes"))
        .select(*by, F.inline("outcomes"))
        .withColumn("met", F.col("failed") == 0)
    )


def enforce_expectations(
    df: DataFrame, expectations: Sequence[Expectation]
) -> tuple[DataFrame, DataFrame]:
    """Eagerly evaluate the expectations and apply their actions. Return the retained rows and the results."""
    results = materialize(evaluate_expectations(df, expectations))
    violations = results.filter("NOT met").collect()
    for violation in violations:
        log.warning(
            "%d rows violate %s (%s)",
            violation.failed,
            violation.expectation,
            violation.action,
        )
    fatal_names = [
        violation.expectation for violation in violations if violation.action == "fail"
    ]
    if fatal_names:
        raise ExpectationFailed(f"expectations not met: {', '.join(fatal_names)}")
    for expectation in expectations:
        if expectation.action == "drop":
            df = df.filter(expectation.met)
    return df, results


def validate_primary_key(df: DataFrame, keys: Sequence[str], table_name: str) -> int:
    """Return the row count, raising if `df` is empty or has null or duplicate `keys`."""
    row_count, null_key_count, duplicate_key_count = (
        df.groupBy(*keys)
        .count()
        .selectExpr(
            "coalesce(sum(count), 0)",
            f"count_if({' OR '.join(f'{column} IS NULL' for column in keys)})",
            "count_if(count > 1)",
        )
        .first()
    )
    if not row_count:
        raise ExpectationFailed(f"{table_name} is empty")
    if null_key_count or duplicate_key_count:
        raise ExpectationFailed(
            f"{table_name} has {null_key_count} null and {duplicate_key_count} repeated keys"
        )
    return row_count
