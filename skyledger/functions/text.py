"""Text and number clean-up expressions.

Every function here returns a ``Column`` built from Spark built-ins, so the
work stays inside whole-stage code generation; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.  Exponents, NaN and Infinity are not decimal numbers.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number, null for null."""
    return F.trim(_col(c)).rlike(DECIMAL_TEXT_PATTERN)


def measure_value(c: Column | str) -> Column:
    """Read a measure cell as an integer.

    The text is trimmed and read as a decimal number, then rounded half away
    from zero (2.5 -> 3, 0.49 -> 0, 12.00 -> 12).  Empty text, ``NA`` or any
    other non-number gives null, as does a value outside the integer range.
    Only the first fraction digit decides, so all others are cut off first and
    nothing is rounded twice.
    """
    text = F.trim(_col(c))
    number = F.when(text.rlike(DECIMAL_TEXT_PATTERN), F.regexp_extract(text, r"^[+-]?[0-9]*([.][0-9])?", 0))
    digits = F.regexp_replace(number, r"^([+-]?)$", "${1}0")
    return F.round(digits.try_cast("decimal(38,1)"), 0).try_cast("int")


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only drops spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def code_in_parens(c: Column | str) -> Column:
    """Text after the last ``(`` with ``)`` stripped from both ends.

    Without a ``(`` the whole text is stripped the same way:
    ``'A (b) (BBB)'`` gives ``'BBB'`` and ``'X (CCC) y'`` gives ``'CCC) y'``.
    """
    return F.btrim(F.substring_index(_col(c), "(", -1), F.lit(")"))


def normalized_flight_number(c: Column | str) -> Column:
    """Flight number as stored: surrounding white space removed, upper case."""
    return F.upper(strip_text(c))


def is_present(c: Column | str) -> Column:
    """A required field passes when it is neither null nor the empty string.

    White space only passes: a blank value is still a value.
    """
    col = _col(c)
    return col.isNotNull() & (col != F.lit(""))
