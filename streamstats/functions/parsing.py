"""Column expressions for delimited records and numbers written as text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. '1250', '1250.5', '1.25e3',
# '.5' and '-3' match; '1.250,00', '€1160', '1d' and '0x10' do not.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The two IEEE special values a message price may carry, in any letter case.
SPECIAL_PATTERN = r"(?i)^[+-]?(nan|infinity)\z"

# Trailing delimiters the producer may append; removed before splitting.
TRAILING_COMMAS = r",+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove surrounding space characters (only U+0020, not tabs)."""
    return F.trim(_col(c))


def is_decimal(text: str | Column) -> Column:
    """True when ``text`` is a plain decimal or exponent number (no padding)."""
    return _col(text).rlike(DECIMAL_PATTERN)


def is_message_number(text: str | Column) -> Column:
    """True when ``text`` is a decimal or exponent number, NaN or Infinity."""
    t = _col(text)
    return t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_PATTERN)


def parse_message_number(text: str | Column) -> Column:
    """Double value of a message price (spaces trimmed); null when invalid.

    NaN and Infinity are accepted, as the stream's producer may send them.
    """
    t = trim_spaces(text)
    sign = F.when(t.startswith("-"), -1.0).otherwise(1.0)
    special = F.when(t.rlike("(?i)nan"), F.lit(float("nan"))).otherwise(sign * F.lit(float("inf")))
    return F.when(is_decimal(t), t.try_cast("double")).when(t.rlike(SPECIAL_PATTERN), special)


def parse_finite_number(text: str | Column) -> Column:
    """Double value of a training number (spaces trimmed); null unless finite.

    '1.250' reads as 1.25 (a thousands dot cannot be told from a decimal
    point); '112,4', words, NaN and Infinity give null.
    """
    t = trim_spaces(text)
    v = t.try_cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(is_decimal(t) & finite, v)


def split_record(value: str | Column) -> Column:
    """Fields of a comma-separated value after dropping trailing commas.

    There is no quoting. Empty inner fields are kept, so 'a,,c' has three
    fields and '' has one.
    """
    stripped = F.regexp_replace(_col(value), TRAILING_COMMAS, "")
    return F.split(stripped, ",", -1)
