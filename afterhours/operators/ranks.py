"""Exact order statistics of a column without gathering the column in one place.

Spark's exact ``median``/``percentile`` aggregates keep every distinct value of a
group in one aggregation buffer, so a large group (a whole table, say) must fit
in one task.  Here the value at a rank is found by narrowing: each round counts
the rows per equal-width bucket of the current value range with an ordinary
grouped aggregate (at most ``buckets`` small rows reach the driver), keeps the
bucket that holds the rank and repeats inside it until all values left are equal.
Every round leaves fewer distinct candidate values, so the search always ends; for
money-like amounts it ends after two or three rounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_V = "__value"


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int], buckets: int = 1024) -> dict[int, float]:
    """Values at 0-based ``ranks`` of the ascending order of ``column`` (NULLs left out, NaN last)."""
    if buckets < 2:
        raise ValueError("buckets must be at least 2")
    if any(r < 0 for r in ranks):
        raise ValueError("ranks are 0-based and cannot be negative")
    v = F.col(column).cast("double")
    values = df.select(v.alias(_V)).where(F.col(_V).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = values.agg(
            F.count(F.when(~F.isnan(_V), 1)).alias("n"),
            F.min(F.when(~F.isnan(_V), F.col(_V))).alias("lo"),
            F.max(F.when(~F.isnan(_V), F.col(_V))).alias("hi"),
        ).first()
        out: dict[int, float] = {}
        finite = [r for r in ranks if r < stats["n"]]
        for r in ranks:
            if r >= stats["n"]:
                out[r] = math.nan
        if finite:
            _narrow(values.where(~F.isnan(_V)), stats["lo"], stats["hi"], 0, stats["n"], sorted(set(finite)), out,
                    buckets)
        return out
    finally:
        values.unpersist()


def _narrow(values: DataFrame, lo: float, hi: float, below: int, count: int, ranks: list[int],
            out: dict[int, float], buckets: int) -> None:
    """Resolve ``ranks``; the ``count`` values in [lo, hi] hold ranks ``below`` .. ``below + count - 1``."""
    if lo == hi:
        for r in ranks:
            out[r] = lo
        return
    inside = values.where(F.col(_V).between(lo, hi))
    # Halves keep the subtraction finite for ranges near the largest doubles.
    scaled = (F.col(_V) / 2 - F.lit(lo / 2)) / F.lit(hi / 2 - lo / 2) * F.lit(buckets)
    bucket = F.least(F.floor(scaled), F.lit(buckets - 1))
    per_bucket = sorted(
        inside.groupBy(bucket.alias("b")).agg(
            F.count(F.lit(1)).alias("n"), F.min(_V).alias("lo"), F.max(_V).alias("hi")).collect(),
        key=lambda row: row["b"])
    start = below
    for row in per_bucket:
        held = [r for r in ranks if start <= r < start + row["n"]]
        if held:
            _narrow(values, row["lo"], row["hi"], start, row["n"], held, out, buckets)
        start += row["n"]


def exact_median(df: DataFrame, column: str, count: int | None = None, **options) -> float | None:
    """Median of the non-NULL values (mean of the two middle ones for an even count); None if there are none.

    ``count`` is the number of non-NULL values when the caller already knows it.
    """
    n = count if count is not None else df.where(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    lower, upper = (n - 1) // 2, n // 2
    at = values_at_ranks(df, column, [lower, upper], **options)
    return (at[lower] + at[upper]) / 2
