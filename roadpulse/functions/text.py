"""Text normalisation.

The cleaning rules strip every character up to U+0020 (spaces, tabs, CR, LF,
vertical tab and the other control characters) from both ends of a value,
but keep inner spaces, accents and U+00A0. Spark's ``trim`` strips spaces
only, so the rule is a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020 at either end of the text. ``\z`` anchors at
# the true end (``$`` would stop before a final line break).
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def trim_text(c: Column) -> Column:
    """Strip characters U+0000..U+0020 from both ends; null stays null."""
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def lower_text(c: Column) -> Column:
    """Lower-case, keeping accents (``'ÑUÑOA'`` becomes ``'ñuñoa'``)."""
    return F.lower(c)


def default_if_null(c: Column, default) -> Column:
    """Replace null with a literal default. NaN is not null and stays NaN."""
    return F.coalesce(c, F.lit(default))


def empty_to_null(c: Column) -> Column:
    """Turn the empty string into null, leaving every other value unchanged."""
    return F.when(c != "", c)


def blank_to_null(c: Column) -> Column:
    """Alias of :func:`empty_to_null` for grouping keys: ``''`` groups with null."""
    return F.nullif(c, F.lit(""))
