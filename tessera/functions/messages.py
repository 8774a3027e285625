"""Decoding and encoding JSON message payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

# Bare NaN and Infinity tokens in value position. Spark's JSON reader accepts
# them as numbers; the object check below sees them as null.
_NON_NUMERIC_TOKEN = r"(?<=[:\[,])(\s*)[-+]?(NaN|Infinity|INF)(?=\s*[,\]}])"


def payload_text(value: Column) -> Column:
    """A message value (UTF-8 bytes) as text."""
    return value.cast("string")


def _without_nan(text: Column) -> Column:
    return F.regexp_replace(text, _NON_NUMERIC_TOKEN, "$1null")


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object.

    Empty text, truncated objects, arrays, bare words and NULL are not, nor
    is an object with other text after it or with keys in single quotes.
    """
    neutral = _without_nan(text)
    # Text after the object would end the array early or add to it.
    alone = F.json_array_length(F.concat(F.lit("["), neutral, F.lit(",0]"))) == 2
    quoted = ~text.contains("'") | F.try_parse_json(neutral).isNotNull()
    return F.coalesce(F.json_object_keys(neutral).isNotNull() & alone & quoted, F.lit(False))


def _is_quoted(text: Column, name: str) -> Column:
    """True when the object's own field ``name`` holds a JSON string, whatever nested fields of that name hold."""
    field = F.variant_get(F.try_parse_json(_without_nan(text)), f"$['{name}']", "variant")
    return F.schema_of_variant(field) == "STRING"


CORRUPT = "_corrupt"

# Anything after a closing brace: more text, or the rest of an outer object.
_TEXT_AFTER_BRACE = r"\}\s*\S"


def decode_json(df: DataFrame, text: str, schema: StructType, accepted: str = "accepted") -> DataFrame:
    """Add one strictly typed column per schema field and an ``accepted`` flag.

    ``accepted`` is true when the text is one complete JSON object. Unknown
    fields are ignored and a missing field is NULL. A field whose JSON token
    has the wrong kind is NULL as well: a quoted number where a number is
    expected, or a number where text is expected. The bare ``NaN`` token
    reads as NaN. Fields of rejected rows are NULL.

    The JSON is parsed once per row, and checked once: the parsed value and then
    the checked one pass through an explode of one element, below which Spark
    cannot copy them into later filters and columns. Only rows the parser marks
    as corrupt, which includes rows with a wrongly typed field, and rows with
    text after a brace are parsed again.
    """
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType())])
    parsed = df.withColumn("_json", F.explode(F.array(F.from_json(
        F.col(text), with_corrupt, {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}))))
    raw = F.col(text)
    ok = F.col("_json").isNotNull() & (
        (F.col("_json." + CORRUPT).isNull() & ~raw.rlike(_TEXT_AFTER_BRACE)) | is_json_object(raw))
    cols = [F.coalesce(ok, F.lit(False)).alias("_accepted")]
    for f in schema.fields:
        c = F.col("_json." + f.name)
        if isinstance(f.dataType, StringType):
            suspicious = c.rlike('^("?([-+0-9]|NaN|Infinity|INF)|[\\[{]|true$|false$)') & raw.rlike(f'"{f.name}"\\s*:\\s*[^"\\sn]')
            c = F.when(suspicious & ~_is_quoted(raw, f.name), F.lit(None)).otherwise(c)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            suspicious = F.isnan(c) | (F.abs(c) == float("inf"))
            c = F.when(suspicious & _is_quoted(raw, f.name), F.lit(None)).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    checked = parsed.withColumn("_checked", F.explode(F.array(F.struct(*cols))))
    known = F.col("_checked._accepted")
    return checked.select(*[F.col("`" + c + "`") for c in df.columns], known.alias(accepted),
                          *(F.when(known, F.col("_checked." + f.name)).alias(f.name) for f in schema.fields))


def json_value(*cols: Column | str) -> Column:
    """One JSON object per row from the named columns; NULL fields are left out."""
    return F.to_json(F.struct(*cols))
