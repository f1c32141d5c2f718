"""Missing-value rules used throughout the reports.

Spark's defaults differ from the reports' in three places, so each rule lives
in one helper:

* a sum, mean or median over a group is missing when any input is missing
  (Spark's aggregates skip NULLs);
* a two-way choice on a missing test is missing (``otherwise`` would pick the
  second branch);
* list membership is never missing (``isin`` on a NULL value is NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(c) -> Column:
    """Aggregate: true when no input of the group is NULL."""
    return F.count(_col(c)) == F.count(F.lit(1))


def strict_sum(c) -> Column:
    """Aggregate sum that is NULL if any input is NULL."""
    return F.when(all_present(c), F.sum(_col(c)))


def strict_avg(c) -> Column:
    return F.when(all_present(c), F.avg(_col(c)))


def strict_median(c) -> Column:
    """Exact median (mean of the two middle values for an even count); NULL if any input is NULL.

    Spark keeps the group's distinct values in one buffer for this, so it suits
    bounded groups; for a whole large table use ``operators.ranks.exact_median``.
    """
    return F.when(all_present(c), F.median(_col(c)))


def in_list(c, values) -> Column:
    """Membership that is false, never NULL, for a missing value."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def if_else(test: Column, yes, no) -> Column:
    """Two-way choice that is NULL when the test is NULL."""
    yes = yes if isinstance(yes, Column) else F.lit(yes)
    no = no if isinstance(no, Column) else F.lit(no)
    return F.when(test, yes).when(~test, no)


def millions(c, digits: int = 2) -> Column:
    """Dollars to millions, rounded half away from zero."""
    return F.round(_col(c) / F.lit(1e6), digits)


def percent_change(new, base) -> Column:
    """``100 * (new - base) / base``; NULL when base is zero or either is NULL."""
    new, base = _col(new), _col(base)
    return F.when(base != 0, F.lit(100.0) * (new - base) / base)
