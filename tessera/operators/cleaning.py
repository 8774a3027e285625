"""Row filters, string scrubbing and measure parsing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.text import decimal_comma, is_blank, scrub_text, to_double


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def require_not_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keep rows with no NULL in the listed columns (all columns by default).

    NaN is a value here, not a missing one.
    """
    names = cols if cols is not None else df.columns
    if not names:
        return df
    cond = reduce(lambda a, b: a & b, [F.col(_quoted(c)).isNotNull() for c in names])
    return df.where(cond)


def map_strings(df: DataFrame, fn) -> DataFrame:
    """Apply ``fn`` to every top-level string column in one projection."""
    cols = []
    for field in df.schema.fields:
        col = F.col(_quoted(field.name))
        if isinstance(field.dataType, StringType):
            col = fn(col)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def scrub_strings(df: DataFrame, null_as: str = "None") -> DataFrame:
    """Scrub every string column (see :func:`tessera.functions.text.scrub_text`)."""
    return map_strings(df, lambda c: scrub_text(c, null_as))


# Plausible body measures, inclusive, in centimetres and kilograms.
HEIGHT_RANGE = (100.0, 250.0)
WEIGHT_RANGE = (25.0, 250.0)


def measure_rejection(height: Column, weight: Column,
                      height_range=HEIGHT_RANGE, weight_range=WEIGHT_RANGE) -> Column:
    """Why a (height, weight) pair fails cleaning, or NULL when it passes.

    The rules apply in order: ``blank`` (NULL or only spaces), ``unparseable``
    (not a number, or NaN, after commas in weight become dots), then
    ``out_of_range``. Height keeps its commas, so ``170,5`` does not parse.
    """
    h = to_double(height)
    w = to_double(decimal_comma(weight))
    return (F.when(is_blank(height) | is_blank(weight), F.lit("blank"))
            .when(h.isNull() | w.isNull() | F.isnan(h) | F.isnan(w), F.lit("unparseable"))
            .when(~h.between(*height_range) | ~w.between(*weight_range), F.lit("out_of_range")))


def clean_measures(df: DataFrame, height: str = "height", weight: str = "weight") -> DataFrame:
    """Keep rows whose measures pass :func:`measure_rejection`, now as doubles."""
    h, w = F.col(height), F.col(weight)
    return (df.where(measure_rejection(h, w).isNull())
              .withColumns({height: to_double(h), weight: to_double(decimal_comma(w))}))


def clean_athlete_bio(bio: DataFrame) -> DataFrame:
    """Athlete profiles: exact repeats removed, then measures parsed and checked.

    Repeats are compared over all columns before parsing, so two rows that
    write the same weight differently (``70,5`` and ``70.5``) both survive.
    """
    return clean_measures(bio.distinct())


def athlete_bio_rejections(bio: DataFrame) -> DataFrame:
    """Profile rows that cleaning rejects, with the first rule failed; ``bio`` has no repeated rows."""
    reason = measure_rejection(F.col("height"), F.col("weight"))
    return (bio.select("athlete_id", "height", "weight", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
