"""Aggregate expressions over weighted rows.

Pair analyses run on *weighted pairs*: one row stands for ``w`` identical
loan-repayment pairs (see :func:`loanbook.operators.pairs.weighted_pairs`).
These helpers give the pair-level count, sum, mean and sample standard
deviation from such rows.  Counts and integer moments are summed exactly as
longs, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

W = "w"


def _w(cond: Column | None) -> Column:
    return F.col(W) if cond is None else F.when(cond, F.col(W)).otherwise(F.lit(0))


def wcount(cond: Column | None = None) -> Column:
    """Pairs meeting ``cond`` (all pairs without one); 0 when none."""
    return F.coalesce(F.sum(_w(cond)), F.lit(0)).cast("bigint")


def wcount_nonnull(x: Column, cond: Column | None = None) -> Column:
    c = x.isNotNull() if cond is None else (x.isNotNull() & cond)
    return wcount(c)


def wsum(x: Column, cond: Column | None = None) -> Column:
    """Sum of ``x`` over pairs, NULLs skipped; NULL when no value."""
    v = x * F.col(W)
    return F.sum(v if cond is None else F.when(cond, v))


def wsum_exact(x: Column, cond: Column | None = None) -> Column:
    """As :func:`wsum` for integer ``x``, summed as a long."""
    v = x.cast("bigint") * F.col(W)
    return F.sum(v if cond is None else F.when(cond, v))


def wmean(x: Column, cond: Column | None = None, integral: bool = False) -> Column:
    """Mean of ``x`` over pairs with a non-NULL ``x``; NULL when none."""
    s = wsum_exact(x, cond) if integral else wsum(x, cond)
    n = F.sum(F.when(x.isNotNull() if cond is None else (x.isNotNull() & cond), F.col(W)))
    return F.try_divide(s.cast("double"), n.cast("double"))


def wstd(x: Column, cond: Column | None = None) -> Column:
    """Sample standard deviation of integer ``x`` over pairs; NULL below two values.

    Uses exact long sums of w, w*x and w*x^2.
    """
    keep = x.isNotNull() if cond is None else (x.isNotNull() & cond)
    n = F.sum(F.when(keep, F.col(W))).cast("double")
    s = F.sum(F.when(keep, x.cast("bigint") * F.col(W))).cast("double")
    q = F.sum(F.when(keep, x.cast("bigint") * x.cast("bigint") * F.col(W))).cast("double")
    var = F.try_divide(q - F.try_divide(s * s, n), n - 1.0)
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def wshare(cond: Column, within: Column | None = None) -> Column:
    """Fraction of pairs (optionally of those meeting ``within``) that meet ``cond``.

    A NULL condition counts as false and stays in the denominator.
    """
    den = wcount(within)
    num = wcount(cond if within is None else (cond & within))
    return F.try_divide(num.cast("double"), den.cast("double"))
