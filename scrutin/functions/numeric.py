"""Scalar numeric helpers used by the marts and reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the range in min-max scaling so that a constant column gives 0.
MINMAX_EPSILON = 1e-9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def margin(leader: str | Column, second: str | Column) -> Column:
    """Leader minus second; NULL when there is no second."""
    return _col(leader) - _col(second)


def minmax_scaled(value: str | Column, low: str | Column, high: str | Column) -> Column:
    """(x - min) / (max - min + 1e-9): 0 for a constant column, just under 1 at the top."""
    return (_col(value) - _col(low)) / (_col(high) - _col(low) + F.lit(MINMAX_EPSILON))


def minmax_scale(df, columns, over=None, suffix: str = "_scaled"):
    """Add ``(x - min) / (max - min + 1e-9)`` per column.

    Without ``over`` the extremes of the whole frame are read once (two numbers
    per column) and applied as literals; with ``over`` each group is scaled by
    its own extremes, joined back on the grouping columns.
    """
    keys = list(over or [])
    aggs = [F.min(c).alias(f"_lo_{c}") for c in columns] + [F.max(c).alias(f"_hi_{c}") for c in columns]
    if not keys:
        row = df.agg(*aggs).first()
        return df.withColumns(
            {f"{c}{suffix}": minmax_scaled(c, F.lit(row[f"_lo_{c}"]), F.lit(row[f"_hi_{c}"])) for c in columns}
        )
    joined = df.join(df.groupBy(*keys).agg(*aggs), keys, "inner")
    out = joined.withColumns({f"{c}{suffix}": minmax_scaled(c, f"_lo_{c}", f"_hi_{c}") for c in columns})
    return out.drop(*[f"_lo_{c}" for c in columns], *[f"_hi_{c}" for c in columns])


def round_half_even(c: str | Column, places: int) -> Column:
    """Round to ``places`` decimals with ties to even (``F.round`` rounds ties up)."""
    return F.bround(_col(c), places)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    den = _col(denominator)
    return F.when(den != 0, _col(numerator) / den)


def display_label(c: str | Column, labels: Mapping[str, str]) -> Column:
    """Readable label of a column name, falling back to the name itself."""
    if not labels:
        return _col(c)
    pairs = []
    for key, value in labels.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c)), _col(c))
