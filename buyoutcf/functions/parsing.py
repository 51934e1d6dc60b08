"""Lenient readers for numbers, dates and loan numbers stored as text.

Feeds deliver some values as free text. These expressions accept only the
documented shapes and turn everything else into null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# white space that typed text may carry at either end
WHITE_SPACE = " \t\n\r\f\v"
# sign, digits with at most one decimal point, optional exponent
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# yyyy-MM-dd, optionally followed by HH:mm:ss and a fraction
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"
# digits only, optionally with a trailing '.0'
INTEGER_TEXT = r"^[0-9]+(\.0)?$"
# optional sign and digits
SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def lenient_double(text: Column) -> Column:
    """Decimal text (after trimming white space) as a double; anything else null."""
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def lenient_date(text: Column) -> Column:
    """'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss[.f]' text as a date.

    Sentinels such as '0' or '0.0', impossible dates such as '1900-00-00'
    and any other text give null.
    """
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(DATE_TEXT), F.substring(trimmed, 1, 10).try_cast("date"))


def loan_number(text: Column) -> Column:
    """Loan number text, trimmed, as an integer; unreadable text gives null."""
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(SIGNED_DIGITS), trimmed.try_cast("bigint"))


def loan_number_lenient(text: Column) -> Column:
    """Hand-typed loan number: digits, optionally with '.0', else null."""
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    digits = F.regexp_replace(trimmed, r"\.0$", "")
    return F.when(trimmed.rlike(INTEGER_TEXT), digits.try_cast("bigint"))


def yyyymm_text(d: Column) -> Column:
    """Month of a date as 'yyyyMM' text."""
    return F.date_format(d, "yyyyMM")


def yyyymm(d: Column) -> Column:
    """Month of a date as the integer yyyymm."""
    return (F.year(d) * 100 + F.month(d)).cast("bigint")
