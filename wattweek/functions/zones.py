"""Training zones: right-closed bins ``(lo, hi]`` over ascending breaks.

``n`` breaks give ``n + 1`` zones, unbounded at both ends. A null or NaN
reading has no zone. Rollups group on the integer zone index and attach the
label and lower bound afterwards from literal arrays, so the label text never
travels through a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Power zone breaks in watts.
POWER_BREAKS: tuple[int, ...] = (-1, 138, 188, 225, 263, 300, 375, 1000)

# Heart-rate zone breaks in beats per minute.
HR_BREAKS: tuple[int, ...] = (0, 106, 140, 157, 174, 210)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_breaks(breaks: Sequence[float]) -> list[float]:
    values = list(breaks)
    if not values:
        raise ValueError("at least one zone break is needed")
    if any(later <= earlier for earlier, later in zip(values, values[1:])):
        raise ValueError(f"zone breaks must be strictly ascending: {values}")
    return values


def format_bound(value: float) -> str:
    """A break as it appears in a zone label: integers without a decimal point."""
    if value == float("inf"):
        return "inf"
    if value == float("-inf"):
        return "-inf"
    as_float = float(value)
    if as_float.is_integer():
        return str(int(as_float))
    return repr(as_float)


def zone_labels(breaks: Sequence[float]) -> list[str]:
    """Labels of all zones, e.g. ``'(-inf, -1]'``, ``'(138, 188]'``, ``'(1000, inf]'``."""
    values = _check_breaks(breaks)
    bounds = [float("-inf"), *values, float("inf")]
    return [f"({format_bound(lo)}, {format_bound(hi)}]" for lo, hi in zip(bounds, bounds[1:])]


def zone_lower_bounds(breaks: Sequence[float]) -> list[float]:
    """Lower bound of every zone; ``-inf`` for zone 0."""
    values = _check_breaks(breaks)
    return [float("-inf"), *[float(b) for b in values]]


def zone_index(value: Column | str, breaks: Sequence[float], nan_guard: bool = True) -> Column:
    """Zone index of a reading: 0 for ``value <= breaks[0]`` up to ``len(breaks)``.

    Null and NaN readings give null, never the top zone. ``nan_guard=False``
    leaves out the NaN test for integer readings, which cannot be NaN.
    """
    values = _check_breaks(breaks)
    v = _col(value)
    expr = F.when(v <= F.lit(values[0]), F.lit(0))
    for i, b in enumerate(values[1:], start=1):
        expr = expr.when(v <= F.lit(b), F.lit(i))
    expr = expr.otherwise(F.lit(len(values)))
    valid = v.isNotNull() & ~F.isnan(v) if nan_guard else v.isNotNull()
    return F.when(valid, expr).cast("int")


def zone_label(index: Column | str, breaks: Sequence[float]) -> Column:
    """Label of a zone index; null for a null index."""
    return F.get(F.array(*[F.lit(x) for x in zone_labels(breaks)]), _col(index))


def zone_lower(index: Column | str, breaks: Sequence[float]) -> Column:
    """Lower bound of a zone index as a double (``-inf`` for zone 0)."""
    return F.get(F.array(*[F.lit(x) for x in zone_lower_bounds(breaks)]), _col(index))


def zone_lower_bound(label: Column | str) -> Column:
    """Parse a zone's lower bound back out of its label text.

    Takes the part before the comma, drops the opening parenthesis and trims;
    ``'-inf'`` parses to negative infinity.
    """
    first = F.split(_col(label).cast("string"), ",").getItem(0)
    text = F.trim(F.regexp_replace(first, r"\(", ""))
    return text.try_cast("double")
