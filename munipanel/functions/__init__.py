"""Column expressions for parsing and normalising raw text.

Every function returns a ``Column`` built from Spark SQL built-ins, so it stays
inside whole-stage code generation and behaves the same with ANSI mode on or
off: text that cannot be read becomes NULL instead of raising.
"""

from munipanel.functions.parsing import (
    decimal_comma,
    lenient_integer,
    percent_fraction,
    period_year,
    plain_double,
    round_half_up,
    safe_ratio,
)
from munipanel.functions.text import (
    band,
    composite_key,
    fill_category,
    flag_equals,
    fold_upper,
    pad_code,
    slugify,
    trim_fold_upper,
)
from munipanel.functions.stats import half_up_ratio, pearson, rounded_mean, share_where, sum_where, unit_hash

__all__ = [
    "band",
    "composite_key",
    "decimal_comma",
    "fill_category",
    "flag_equals",
    "fold_upper",
    "half_up_ratio",
    "lenient_integer",
    "pad_code",
    "pearson",
    "percent_fraction",
    "period_year",
    "plain_double",
    "round_half_up",
    "rounded_mean",
    "safe_ratio",
    "share_where",
    "slugify",
    "sum_where",
    "trim_fold_upper",
    "unit_hash",
]
