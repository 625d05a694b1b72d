"""Lenient readers for numbers delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optionally a point and more digits.
_PLAIN_DECIMAL = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_integer(c: Column | str, dtype: str = "int") -> Column:
    """Whole part of a plain decimal as an integer type; anything else is NULL.

    ``'287'`` is 287, ``'287.9'`` is 287, ``'-3.9'`` is -3; ``'1,234'``, ``'1e2'``,
    ``''``, ``'ABS'`` and values that overflow ``dtype`` are NULL.
    """
    c = _col(c)
    whole = F.regexp_extract(c, _PLAIN_DECIMAL, 1)
    return F.when(c.rlike(_PLAIN_DECIMAL), whole.try_cast(dtype))


def decimal_comma(c: Column | str) -> Column:
    """Every comma becomes a point, then the text is read as a double.

    ``'8,00'`` is 8.0 and ``'55'`` is 55.0; ``'1.234,5'`` (two points after the
    swap) and other unreadable text are NULL.
    """
    return F.translate(_col(c), ",", ".").try_cast("double")


def plain_double(c: Column | str) -> Column:
    """Text read as a double without comma handling; unreadable text is NULL."""
    return _col(c).try_cast("double")


def percent_fraction(c: Column | str) -> Column:
    """Percent text as a fraction: ``'56.11%'`` is 0.5611, ``'50'`` is 0.5.

    Every ``%`` is removed first; ``''`` and ``'NULL'`` become NULL; no clamping,
    so ``'104%'`` is 1.04. A decimal comma (``'56,11%'``) is unreadable.
    """
    stripped = F.replace(_col(c), F.lit("%"), F.lit(""))
    return F.when(~stripped.isin("", "NULL"), stripped.try_cast("double") / F.lit(100.0))


def period_year(c: Column | str) -> Column:
    """The year of a ``YYYYS`` or ``YYYY-S`` exam period, as an integer."""
    return F.substring(_col(c), 1, 4).try_cast("int")


def round_half_up(c: Column | str, digits: int = 0) -> Column:
    """Half-up rounding to ``digits`` decimals (Spark's ``round`` is half-up)."""
    return F.round(_col(c), digits)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` when ``den > 0``, otherwise NULL."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, num.cast("double") / den.cast("double"))
