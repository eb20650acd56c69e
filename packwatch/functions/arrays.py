"""Per-frame array expressions over cell voltages, probe readings and SOC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def median(arr: Column) -> Column:
    """Median of a numeric array; an even length averages the middle two.

    NULL for a NULL or empty array.  Callers reject arrays holding NULL
    elements first (``sort_array`` puts them first).
    """
    ordered = F.sort_array(arr)
    n = F.size(arr)
    lo = F.floor((n - 1) / 2).cast("int")
    hi = F.floor(n / 2).cast("int")
    return F.when(n > 0, (F.get(ordered, lo) + F.get(ordered, hi)) / 2)


def minus_scalar(arr: Column, value: Column) -> Column:
    """Each element minus ``value`` (for example the pack median).

    ``value`` enters the lambda as a repeated array instead of an outer
    reference: the optimizer may inline an outer expression into the lambda
    body, where it would be re-evaluated for every element.
    """
    return F.zip_with(arr, F.array_repeat(value, F.size(arr)), lambda x, m: x - m)


def signs(arr: Column) -> Column:
    """-1, 0 or 1 by the sign of each element."""
    return F.transform(arr, lambda x: F.signum(x).cast("int"))


def has_null(arr: Column) -> Column:
    return F.exists(arr, lambda x: x.isNull())


def all_within(arr: Column, lo: float, hi: float) -> Column:
    """Every element in ``[lo, hi]``; NULL elements make the test fail."""
    return F.coalesce(F.forall(arr, lambda x: x.between(lo, hi)), F.lit(False))


def not_all_equal(arr: Column) -> Column:
    """The elements are not all the same value."""
    return F.coalesce(F.array_min(arr) != F.array_max(arr), F.lit(False))


def tail_varies(arr: Column) -> Column:
    """Elements 2..N are not all equal; fewer than three elements fail."""
    n = F.size(arr)
    return F.when(
        n >= 3, F.size(F.array_distinct(F.slice(arr, 2, n - 1))) > 1
    ).otherwise(F.lit(False))


def voltage_flags(cell_mv: Column, low: float = 2500.0, high: float = 4500.0) -> Column:
    """Per cell 1 (at or below ``low``), 2 (at or above ``high``) or 0, then the
    distinct values in first-seen order, e.g. ``[0, 1]`` or ``[2]``."""
    return F.array_distinct(
        F.transform(cell_mv, lambda x: F.when(x <= low, 1).when(x >= high, 2).otherwise(0))
    )
