"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that scrubbing keeps: ASCII letters, digits, comma, dot,
# backslash, double quote and single quote. Everything else is deleted,
# spaces and hyphens included.
SCRUB_PATTERN = '[^A-Za-z0-9,.\\\\"\']'

# A number in decimal notation.
DECIMAL_PATTERN = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"

# Label given to a result row without a medal.
NO_MEDAL = "No medal"

# The three medal labels, spelled exactly as a medal is recorded.
MEDALS = ("Gold", "Silver", "Bronze")


def scrub_text(c: Column, null_as: str = "None", pattern: str = SCRUB_PATTERN) -> Column:
    """Delete every character matched by ``pattern``; NULL becomes ``null_as`` first."""
    return F.regexp_replace(F.coalesce(c, F.lit(null_as)), pattern, "")


def is_blank(c: Column) -> Column:
    """NULL, empty, or only spaces (tabs are not spaces here)."""
    return c.isNull() | (F.trim(c) == "")


def decimal_comma(c: Column) -> Column:
    """Turn every comma into a dot, so ``70,5`` reads as 70.5."""
    return F.translate(c, ",", ".")


def to_double(c: Column) -> Column:
    """Parse text in decimal notation as a number; other text gives NULL.

    An exponent and outer spaces may be there. Type letters (``180d``),
    hexadecimal digits (``0xB4p0``) and names such as ``NaN`` are not numbers.
    """
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """Treat NaN as a missing value."""
    return F.when(~F.isnan(c), c)


def medal_label(medal: Column, default: str = NO_MEDAL) -> Column:
    """Fill a missing medal: NULL, blank, or ``nan`` in any case after trimming.

    Every other value passes through as recorded, untrimmed.
    """
    missing = medal.isNull() | (F.trim(medal) == "") | (F.lower(F.trim(medal)) == "nan")
    return F.when(missing, F.lit(default)).otherwise(medal)
