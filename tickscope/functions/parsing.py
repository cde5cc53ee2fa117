"""Decoding JSON payloads and ISO-8601 times into typed columns.

Everything here is a Spark SQL expression, so it runs inside whole-stage code
generation and can be used on batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

# The one accepted shape of a payload time: date, 'T', time, an optional fraction
# of up to six digits and an optional trailing 'Z'. Anything else is unparseable.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"

# Parse format used once the shape is known to be right. The zone designator is
# appended before parsing so that the instant never depends on the session zone.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 UTC text to a timestamp; null for junk and impossible dates.

    ``2026-02-03T05:52:48.852195`` and ``2026-02-03T05:52:48.852195Z`` give the
    same instant. Strict resolution makes ``2026-02-31T25:00:00`` null instead of
    rolling it over.
    """
    zoned = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("Z"))
    return F.when(text.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(zoned, F.lit(ISO_UTC_FORMAT)))


# Text that a JSON number, boolean, object or array would give when read as text.
_OTHER_KIND = r"(?s)^(true|false|[\[{].*|-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)$"


def _first_token(text: Column, key: str) -> Column:
    """How the value of ``key`` starts in JSON object text: a quote, a whole number, or nothing for other kinds.

    The search stands in a lambda, which Spark evaluates outside its generated code. With one search per field that
    code would outgrow what the JVM compiles, and every row would pay for it, not only those searched.
    """
    string = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
    before = rf'(?s)^[^"]*+(?:"(?!{key}"\s*:){string}[^"]*+)*+'
    start = before + rf'"{key}"\s*:\s*("|-?[0-9][0-9.eE+-]*)'
    return F.get(F.transform(F.array(text), lambda x: F.regexp_extract(x, start, 1)), F.lit(0))


def _of_kind(value: Column, field: T.StructField, text: Column) -> Column:
    """The decoded value if its JSON kind fits the field.

    The text is searched only for values that leave a doubt. The search stands in the last branch alone, where
    Spark does not take it for a shared expression and run it on every row.
    """
    token = _first_token(text, field.name)
    if isinstance(field.dataType, T.StringType):
        doubtful = F.when(token == '"', value).when(token != "", token)
        # Most texts, times included, are settled without a pattern: no number holds a T.
        start = F.substring(value, 1, 1)
        plain = ~start.isin(*"tf[{-0123456789") | (start.between("0", "9") & value.contains("T"))
        return F.when(value.isNull() | plain, value).otherwise(
            F.when(~value.rlike(_OTHER_KIND), value).otherwise(doubtful))
    if isinstance(field.dataType, T.DoubleType):
        return F.when(value.isNull() | is_finite(value), value).otherwise(F.when(token != '"', value))
    return value


def decode_json(rows: DataFrame, schema: T.StructType, text: str = "value", whole: str = "is_object") -> DataFrame:
    """Add the fields of JSON object text, and ``whole``: whether the text is one complete object.

    A field of the wrong JSON kind is null: a quoted number for a double, a fraction for a bigint, an object
    for text. A bare number in a text field keeps its digits as written. Unknown fields are ignored, and every
    field is null where the text is not a complete object.

    The text is read as the first of two array elements, so anything after its closing brace shows. The parsed
    array passes through a generator, which keeps filters on its fields above it: each text is parsed once.
    """
    pair = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(",{}]")), T.ArrayType(schema),
                       {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    parsed = rows.withColumn("_pair", F.explode(F.array(pair)))
    found = F.get("_pair", F.lit(0))
    complete = F.coalesce((F.size("_pair") == 2) & found.isNotNull(), F.lit(False))
    fields = {f.name: F.when(complete, _of_kind(found[f.name], f, F.col(text))) for f in schema.fields}
    return parsed.withColumns({**fields, whole: complete}).drop("_pair")


def utc_iso_text(ts: Column) -> Column:
    """A timestamp as UTC text ``YYYY-MM-DDTHH:MM:SS.ffffff`` with no zone suffix.

    Built from epoch microseconds, so the text never depends on the session
    time zone.
    """
    day_us = F.lit(86_400_000_000)
    micros = F.unix_micros(ts)
    days = F.floor(micros / day_us)
    rest = micros - days * day_us

    def part(value, width):
        return F.lpad(value.cast("bigint").cast("string"), width, "0")

    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"), F.lit("T"),
        part(F.floor(rest / F.lit(3_600_000_000)), 2), F.lit(":"),
        part(F.floor(rest / F.lit(60_000_000)) % 60, 2), F.lit(":"),
        part(F.floor(rest / F.lit(1_000_000)) % 60, 2), F.lit("."),
        part(rest % F.lit(1_000_000), 6),
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def is_finite(x: Column) -> Column:
    """True when a double is neither null, NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
