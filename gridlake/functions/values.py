"""Null handling, rounding and other column helpers shared by all tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Hourly means and capacity totals are rounded to this many decimals, so that ties and thresholds
# don't depend on floating-point summation order.
DECIMALS = 6


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def non_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(as_column(value), F.lit(0))


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(as_column(condition), F.lit(False))


def rounded(value: ColumnOrName) -> Column:
    return F.round(value, DECIMALS)


def has_variation(value: ColumnOrName) -> Column:
    """Return an aggregate that checks whether a group's values differ by more than floating-point noise."""
    return F.max(value) - F.min(value) > 0.1 * 10**-DECIMALS


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive `select` expression so that downstream filters don't recompute it.

    Predicate pushdown inlines column expressions into the filter, even below an aggregation.
    Spark can't push such a filter past an `explode`, and this one yields one row per input row.
    """
    return F.explode(F.array(value))
