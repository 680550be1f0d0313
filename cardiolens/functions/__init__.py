"""Column expressions shared by the operators: codes, numbers, dates and p-values."""

from cardiolens.functions.codes import (
    DECIMAL_PATTERN,
    as_number,
    canonical_code,
    canonical_code_sql,
    is_decimal,
    trimmed_or_null,
)
from cardiolens.functions.numeric import is_missing, not_missing, round_half_even
from cardiolens.functions.pvalues import chi_square_upper_tail, f_upper_tail
from cardiolens.functions.timeutil import hours_between, micros_between, utc_date, utc_month

__all__ = [
    "DECIMAL_PATTERN", "as_number", "canonical_code", "canonical_code_sql", "is_decimal",
    "trimmed_or_null", "is_missing", "not_missing", "round_half_even",
    "chi_square_upper_tail", "f_upper_tail", "hours_between", "micros_between",
    "utc_date", "utc_month",
]
