"""Encoding rows as the JSON messages the jobs publish."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}


def json_text(*cols: Column, keep_nulls: bool = False) -> Column:
    """A JSON object of the given columns, in order, without spaces."""
    return F.to_json(F.struct(*cols), KEEP_NULLS if keep_nulls else {})


def sql_timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, with a fraction (trailing zeros removed) only when it is not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    fraction = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(fraction == "", whole).otherwise(F.concat(whole, F.lit("."), fraction))


def average_content(device_id: Column, avg: Column) -> Column:
    """The push message's ``content``: ``{"deviceId":<id>,"avgTemperature":<avg>}`` as text."""
    return json_text(device_id.alias("deviceId"), avg.alias("avgTemperature"))


def average_message(device_id: Column, avg: Column) -> list[Column]:
    """``websocketId`` (the constant recipient ``user``) and ``content`` of a device average message."""
    return [F.lit("user").alias("websocketId"), average_content(device_id, avg).alias("content")]


def alert_value(device_id: Column, cnt: Column, ts: Column, t_range: Column) -> Column:
    """The alert topic's JSON value with nulls written and an SQL-style time."""
    return json_text(
        device_id.alias("deviceId"), cnt.alias("cnt"), sql_timestamp_text(ts).alias("ts"),
        t_range.alias("t_range"), keep_nulls=True,
    )
