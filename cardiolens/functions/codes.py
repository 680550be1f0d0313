"""Category codes as text: trimming, missing markers, numbers and one canonical spelling.

Source systems spell the same code as ``1``, ``1.0``, `` 1`` or ``1 ``. The canonical
form is: trimmed; ``?`` or empty is NULL; a decimal number (optional sign, digits,
optional fraction) with an integral value is its plain digits; another number is its
shortest decimal form (``2.50`` is ``2.5``); any other text is kept trimmed. The rule is
idempotent and written in Spark SQL, so it runs inside whole-stage codegen and can also
be embedded in a saved ML pipeline as a ``SQLTransformer``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = "^[+-]?[0-9]+([.][0-9]*)?$"

# Text that stands for a missing value once trimmed.
MISSING_MARKERS = ("", "?")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def trimmed_or_null_sql(column: str) -> str:
    """SQL text: the trimmed code, NULL for a missing marker."""
    t = f"trim({_quote(column)})"
    return f"(CASE WHEN {t} IN ('', '?') THEN NULL ELSE {t} END)"


def canonical_code_sql(column: str) -> str:
    """SQL text of the canonical code of a string column.

    Single digits, the bulk of real codes, are returned as they are. Other text is trimmed once;
    ``d.0`` takes a path of plain string comparisons, and any other decimal number goes through a
    short chain of regex rewrites (drop a ``+``, trailing fraction zeros, a bare point, leading
    zeros, and the sign of zero). The chain stands in a lambda: written out for many columns, it
    makes the generated code too long to be compiled to machine code.
    """
    code = _quote(column)
    point_zero = "(length(t) = 3 AND substr(t, 2, 2) = '.0' AND substr(t, 1, 1) BETWEEN '0' AND '9')"
    rewritten = "regexp_replace(t, '^[+]', '')"
    rewritten = f"regexp_replace({rewritten}, '([.][0-9]*?)0+$', '$1')"
    rewritten = f"regexp_replace({rewritten}, '[.]$', '')"
    rewritten = f"regexp_replace({rewritten}, '^(-?)0+(?=[0-9])', '$1')"
    rewritten = f"regexp_replace({rewritten}, '^-0$', '0')"
    other = (f"CASE WHEN t IS NULL OR t IN ('', '?') THEN NULL WHEN length(t) = 1 THEN t "
             f"WHEN {point_zero} THEN substr(t, 1, 1) WHEN t RLIKE '{DECIMAL_PATTERN}' THEN {rewritten} ELSE t END")
    return (f"(CASE WHEN length({code}) = 1 AND {code} BETWEEN '0' AND '9' THEN {code} "
            f"ELSE transform(array(trim({code})), t -> {other})[0] END)")


def canonical_code(column: str) -> Column:
    """The canonical code of a string column, as a Column."""
    return F.expr(canonical_code_sql(column))


def trimmed_or_null(column: str) -> Column:
    """The trimmed code with ``?`` and empty text made NULL."""
    return F.expr(trimmed_or_null_sql(column))


def is_decimal(text: Column) -> Column:
    """True where already-trimmed text is a decimal number."""
    return text.rlike(DECIMAL_PATTERN)


def as_number(column: str) -> Column:
    """The code read as a double: trimmed, and NULL unless it is a decimal number.

    Text such as ``NA``, ``1,0``, ``x``, ``?`` or empty becomes NULL; the job never fails
    on bad text (the cast only runs on text that matched the pattern).
    """
    t = F.trim(F.col(column))
    return F.when(is_decimal(t), t.try_cast("double"))
