"""Relational operators with the reports' ordering and missing-value rules.

Plain Spark calls (``select``, ``filter``, ``groupBy().count()``,
``unionByName``, ``unpivot``) are used directly by the analyses; this module
holds only the operations whose semantics need care.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under an explicit ordering.

    Uses ``min_by`` over a struct of the ordering columns: an aggregate with
    map-side partial aggregation, so repeated rows are collapsed before the
    shuffle and a group is never materialised whole.  Its buffer is a struct,
    so Spark runs it as a sort aggregate; the analyses use it on small tables
    and use fixed-width ``min``/``min_by`` where the rows are many.  ``order`` holds
    ascending sort expressions; wrap a column in ``-`` or use a descending key
    expression for the reverse.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)])
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), ordering).alias("__row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("__row")[c].alias(c) for c in others])


def running_sum(df: DataFrame, value: str, order: Sequence[Column], out: str,
                partition: Sequence[str] = ()) -> DataFrame:
    """Cumulative sum in ``order``; NULL from the first NULL input onwards.

    The window is partitioned by ``partition`` (a licence type, for instance);
    callers apply it to already aggregated, small tables.
    """
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    complete = F.count(F.col(value)).over(w) == F.count(F.lit(1)).over(w)
    return df.withColumn(out, F.when(complete, F.sum(F.col(value)).over(w)))


def share_of_total(df: DataFrame, value: str, out: str, digits: int | None = 2) -> DataFrame:
    """Each row's percentage of the column total (the total includes every row).

    For aggregated tables whose rows are bounded by a small domain (zoning
    classes and codes, say): the total is a window over the whole aggregate,
    so the upstream work runs once and only the few aggregated rows meet in
    one task.
    """
    total = F.sum(F.col(value)).over(Window.partitionBy())
    pct = F.when(total != 0, F.lit(100.0) * F.col(value) / total)
    if digits is not None:
        pct = F.round(pct, digits)
    return df.withColumn(out, pct)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where missing keys match each other; key columns appear once."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        merged = [F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys]
        rest = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
        return joined.select(*merged, *rest)
    return joined.drop(*[f"__r_{k}" for k in keys])


def complete_bins(counts: DataFrame, group_keys: Sequence[str], bin_col: str, lo: int, hi: int,
                  n: str = "n") -> DataFrame:
    """Add the missing bins ``lo..hi`` of every group as zero counts.

    The groups come from ``counts`` itself (an aggregated table), so only groups
    with at least one row appear.
    """
    groups = counts.select(*group_keys).distinct()
    grid = groups.withColumn(bin_col, F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    joined = null_safe_join(grid, counts, [*group_keys, bin_col], "left")
    return joined.withColumn(n, F.coalesce(F.col(n), F.lit(0)).cast("long"))
