"""Numeric column helpers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_default(value: Column, default: float) -> Column:
    """Cast ``value`` to double, replacing null, NaN and infinite values with ``default``."""
    number = value.cast("double")
    return F.when(is_finite(number), number).otherwise(float(default))


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the bin index of ``value``. Bins are right-closed, so an edge falls in the lower bin."""
    first_edge, *remaining_edges = edges
    case_expr = F.when(value <= first_edge, 0)
    for index, edge in enumerate(remaining_edges, start=1):
        case_expr = case_expr.when(value <= edge, index)
    return case_expr.otherwise(len(edges))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def literal_at(options: Sequence, index: Column) -> Column:
    """Return the literal at the zero-based ``index`` of ``options``."""
    return F.get(F.lit(list(options)), index)
