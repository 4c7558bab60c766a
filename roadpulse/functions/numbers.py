"""Lenient number parsing and day arithmetic.

The alert export is all text and dirty: ``'7.0'`` in an int column, ``' 6'``
with padding, ``'alta'`` or ``'x'`` instead of a number, ``'2\\r'`` with a
carriage return. A bad value must null the field, never fail or drop the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.text import trim_text

# Plain decimal text: optional sign, digits with an optional fraction, optional
# exponent. Words such as 'Infinity' or 'inf' do not match.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _clean_number_text(c: Column) -> Column:
    t = trim_text(c)
    return F.when(t.rlike(_DECIMAL_TEXT), t)


def lenient_integral(c: Column, dtype: T.DataType = T.IntegerType()) -> Column:
    """Parse text as an int or bigint, truncating decimal text toward zero.

    ``'7.0'`` and ``'7.9'`` give 7, ``'-7.9'`` gives -7, ``' 6'`` gives 6; words,
    empty text and values out of range give null. The whole part is taken from
    the text, so no digit after the point can round it up; only text with an
    exponent goes through a double.
    """
    t = _clean_number_text(c)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]*)", 1)
    plain = F.when(whole.rlike("[0-9]"), whole).otherwise("0").try_cast(dtype)
    return F.when(t.rlike("[eE]"), t.try_cast("double").try_cast(dtype)).when(t.isNotNull(), plain)


def lenient_float(c: Column, dtype: T.DataType = T.FloatType()) -> Column:
    """Parse text as a float or double: decimal text, or exactly ``'NaN'``.

    Out-of-range values (which would become infinite) and words give null.
    """
    t = trim_text(c)
    parsed = F.when(t.rlike(_DECIMAL_TEXT) | (t == "NaN"), t.try_cast(dtype))
    return F.when(~F.isnan(parsed) & ((parsed == float("inf")) | (parsed == float("-inf"))), None).otherwise(parsed)


def lenient_number(c: Column, dtype: T.DataType) -> Column:
    """Dispatch to :func:`lenient_integral` or :func:`lenient_float` by target type."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return lenient_integral(c, dtype)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return lenient_float(c, dtype)
    raise TypeError(f"not a numeric type: {dtype}")


def epoch_day(ms: Column) -> Column:
    """Whole UTC days since 1970-01-01, truncating toward zero (-1 ms gives day 0)."""
    return F.call_function("div", ms.cast("long"), F.lit(86400000).cast("long"))
