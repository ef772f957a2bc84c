"""Null-safe arithmetic helpers (ANSI mode raises on division by zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that ordering and aggregates treat it as missing."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL where b is 0 or NULL."""
    a, b = col_(a), col_(b)
    return F.when(b != 0, a / b)


def quantise(c: str | Column, scale: float = 1e6) -> Column:
    """Round half away from an exact tie, for stable comparisons of computed doubles."""
    c = col_(c)
    return F.floor(c * scale + 0.501) / scale
