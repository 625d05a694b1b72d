"""Aggregate expressions that stay defined on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over the rows where both values are non-NULL.

    Built from the ``regr_*`` co-moments so that fewer than two pairs or a
    constant column give NULL under ANSI mode instead of raising, and so the
    aggregate splits into partial and final steps like any other.
    """
    x, y = _col(x).cast("double"), _col(y).cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def share_where(cond: Column) -> Column:
    """Fraction of rows where ``cond`` holds; NULL counts as false and stays in the denominator."""
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def sum_where(value: Column | str, cond: Column) -> Column:
    """Sum of ``value`` over the rows where ``cond`` holds; 0 when none does."""
    return F.sum(F.when(cond, _col(value)).otherwise(F.lit(0)))


def rounded_mean(c: Column | str, digits: int) -> Column:
    """Mean rounded half-up to ``digits`` decimals, computed exactly.

    Values are summed as decimals (eight places), so the result does not
    depend on summation order or partitioning and a mean that sits exactly
    on a half (43.725) rounds up, which a binary double sum can miss. The
    result is a double.
    """
    exact = F.avg(_col(c).try_cast("decimal(28,8)"))
    return F.round(exact, digits).cast("double")


def half_up_ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half-up to ``digits`` decimals in exact integer arithmetic.

    Both sides are non-negative whole numbers (sums and counts); NULL when
    ``den`` is 0.
    """
    scale = 10**digits
    base = (F.lit(2) * den).cast("decimal(38,0)")
    twice = (num.cast("decimal(38,0)") * F.lit(2 * scale) + den.cast("decimal(38,0)")).cast("decimal(38,0)")
    # Taking the remainder off first leaves a whole quotient, which the division can't round.
    return F.when(den > 0, (F.floor((twice - twice % base) / base) / F.lit(scale)).cast("double"))


def unit_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """A reproducible pseudo-random number in [0, 1) from a seed, a salt and row keys.

    Depends only on the key values, so repeated rows land together and the
    result does not change with partitioning or reruns.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)
