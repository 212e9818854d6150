"""Decoding JSON topic values into typed columns.

Messages are parsed once into a variant, then each field is read as text,
validated and cast with built-in expressions.  Reading fields as text keeps
quoted numbers ("7", "45.10") usable and lets one decoder tell the failure
classes apart; the casts use ``try_cast`` so a bad value becomes null instead
of failing the job.  Numbers keep all their digits.

Decoders return the input columns plus typed fields and flags; the operators
decide which rows are valid for their purpose.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.schemas import EXACT_TMP, FLAT_READING_TMP

# Integer literals, or strings of digits.
INTEGER_TEXT = r"^-?[0-9]+$"


def utf8_text(value: Column) -> Column:
    """Bytes as text; invalid UTF-8 sequences become U+FFFD and null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def with_columns_once(df: DataFrame, columns: dict[str, Column], at_once: int = 2) -> DataFrame:
    """Add columns that are computed once per row, however often later filters use them.

    They come out of a one-element ``explode``: Spark copies a plain column's
    expression into every filter on it, but pushes none below a generator.
    Each generator adds ``at_once`` columns, as its code is one method and the
    JVM leaves very long methods uncompiled.
    """
    names = list(columns)
    for first in range(0, len(names), at_once):
        row = F.struct(*[columns[name].alias(name) for name in names[first:first + at_once]])
        df = df.select("*", F.explode(F.array(row)).alias("_once")).select(*df.columns, "_once.*")
    return df


def with_json_object(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: a variant to read fields from when the text is exactly one JSON object, else null.

    The parser ignores what follows the closing bracket of an array, so the
    text is parsed as the first of two elements and counts only if the second
    one, the text's own hash, is read back.  A bare ``NaN`` is not JSON.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    is_whole = F.try_variant_get("_pair", "$[1]", "bigint") == mark
    is_braced = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    found = F.when(F.is_valid_utf8(text) & is_braced & is_whole, F.col("_pair"))
    return with_columns_once(with_columns_once(df, {"_pair": pair}), {name: found}).drop("_pair")


def with_message(records: DataFrame) -> DataFrame:
    """Add ``_j``: the message in ``value``, null unless it is exactly one JSON object."""
    return with_json_object(records, F.col("value").cast("string"), "_j")


def is_object() -> Column:
    """Whether ``value`` holds exactly one JSON object (needs ``with_message``); null for a tombstone."""
    return F.when(F.col("value").isNotNull(), F.col("_j").isNotNull())


def field_text(message: Column, path: str) -> Column:
    """A field of a message from ``with_json_object`` as text; null if it is absent or null."""
    return F.try_variant_get(message, f"$[0].{path}", "string")


def field_kind(message: Column, path: str) -> Column:
    """The type that a field was written in, such as BIGINT, STRING or OBJECT<...>; null if it is absent."""
    return F.schema_of_variant(F.try_variant_get(message, f"$[0].{path}", "variant"))


def has_object(message: Column, path: str) -> Column:
    """Whether a field holds an object, not a string that looks like one."""
    return F.coalesce(field_kind(message, path).startswith("OBJECT"), F.lit(False))


def integer_field(message: Column, path: str) -> Column:
    """An integer literal or a string of digits as BIGINT; anything else, like 17.0, is null."""
    kind, text = field_kind(message, path), field_text(message, path)
    return F.when(kind == "BIGINT", F.try_variant_get(message, f"$[0].{path}", "bigint")).when(
        (kind == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def decode_flat_readings(records: DataFrame) -> DataFrame:
    """Decode flat readings ``{"deviceId":..,"tmp":..,"ts":..}``.

    Adds: ``is_object``, ``has_msg`` (a ``msg`` object at the top level),
    ``device_text`` (deviceId as written), ``deviceId`` (BIGINT),
    ``tmp_numeric`` (tmp parses as a number), ``tmp`` (DECIMAL(5,2) rounded
    half-up, null beyond 999.99), ``ts`` (BIGINT ms).  Field names are case-sensitive.
    """
    message = F.col("_j")
    tmp = field_text(message, "tmp")
    return with_columns_once(with_message(records), {
        "is_object": is_object(),
        "has_msg": has_object(message, "msg"),
        "device_text": field_text(message, "deviceId"),
        "deviceId": integer_field(message, "deviceId"),
        "tmp_numeric": tmp.try_cast("decimal(38,18)").isNotNull(),
        "tmp": tmp.try_cast(FLAT_READING_TMP),
        "ts": integer_field(message, "ts"),
    }).drop("_j")


def decode_envelope_readings(records: DataFrame) -> DataFrame:
    """Decode wrapped readings ``{"msg":{"deviceId":..,"tmp":..,"ts":..}}``.

    Adds: ``is_object``, ``has_msg`` (``msg`` is an object), ``deviceId``
    (BIGINT), ``tmp`` (DECIMAL(18,6), exact, no range limit), ``ts`` (BIGINT ms).
    A field of a ``msg`` that is no object is absent.
    """
    message = F.col("_j")
    return with_columns_once(with_message(records), {
        "is_object": is_object(),
        "has_msg": has_object(message, "msg"),
        "deviceId": integer_field(message, "msg.deviceId"),
        "tmp": field_text(message, "msg.tmp").try_cast(EXACT_TMP),
        "ts": integer_field(message, "msg.ts"),
    }).drop("_j")


def decode_any_reading(records: DataFrame) -> DataFrame:
    """Decode a reading in either shape: wrapped when ``msg`` is an object, else flat.

    Adds ``is_object``, ``deviceId`` (BIGINT), ``tmp`` (DECIMAL(5,2) rounded
    half-up, null beyond 999.99) and ``ts`` (BIGINT ms).
    """
    wrapped = with_columns_once(with_message(records), {
        "is_object": is_object(), "_wrapped": has_object(F.col("_j"), "msg")})

    def pick(read: Callable[[Column, str], Column], field: str) -> Column:
        return F.when(F.col("_wrapped"), read(F.col("_j"), f"msg.{field}")).otherwise(read(F.col("_j"), field))

    return with_columns_once(wrapped, {
        "deviceId": pick(integer_field, "deviceId"),
        "tmp": pick(field_text, "tmp").try_cast(FLAT_READING_TMP),
        "ts": pick(integer_field, "ts"),
    }).drop("_j", "_wrapped")


def decode_node_events(records: DataFrame) -> DataFrame:
    """Decode node events ``{"ts":..,"node":..}``: adds ``is_object``, ``ts`` (BIGINT) and ``node`` (text as sent)."""
    return with_columns_once(with_message(records), {
        "is_object": is_object(),
        "ts": integer_field(F.col("_j"), "ts"),
        "node": field_text(F.col("_j"), "node"),
    }).drop("_j")
