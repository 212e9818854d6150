"""Threshold alerts: rule checking, alert windows, episodes and the notification outbox."""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.numeric import floor_to, ntz_from_millis
from sensorflow.operators.ordering import dealt, previous_row

UNIT_SECONDS = {"SECOND": 1, "MINUTE": 60, "HOUR": 3600}

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
SIGNED_INTEGER_TEXT = r"^[+-]?[0-9]+$"
COUNT_TEXT = r"^[0-9]+$"
INTERVAL_TEXT = r"^'([0-9]+)' (SECOND|MINUTE|HOUR)$"

# Temperatures of the flat topic lie between these whole degrees.
COLDEST, HOTTEST = -1000, 999

HOUR_MS = 3_600_000


@dataclass(frozen=True)
class AlertRule:
    """Typed alert arguments: threshold, minimum count and window."""

    rule_id: int
    tem: Decimal
    lowest_cnt: int
    window_seconds: int
    t_range: str

    @property
    def min_count(self) -> int:
        # A window is only formed by a reading, so at least one hot reading is needed.
        return max(self.lowest_cnt, 1)


def interval_label(interval: Column) -> Column:
    """``'10' SECOND`` -> ``10-SECOND``: spaces become hyphens and quotes are removed."""
    return F.regexp_replace(F.regexp_replace(interval, " ", "-"), "'", "")


def validate_rules(rules: DataFrame, count_pattern: str = COUNT_TEXT, tem_type: str = "decimal(10,3)") -> DataFrame:
    """Check each rule row: ``rule_id, valid, reason, tem_value, lowest_cnt_value, window_seconds, t_range``.

    ``tem`` (trimmed) must be a decimal number, ``lowest_cnt`` (trimmed) match
    ``count_pattern`` (a non-negative integer by default) and ``interval`` read
    ``'<n>' UNIT`` with n a positive integer and UNIT SECOND, MINUTE or HOUR.
    ``reason`` names the first failing field.  ``tem_type`` is the type of
    ``tem_value``; a wider one keeps more decimals of the threshold.
    """
    tem = F.trim(F.col("tem"))
    low = F.trim(F.col("lowest_cnt"))
    n = F.regexp_extract(F.col("interval"), INTERVAL_TEXT, 1)
    unit = F.regexp_extract(F.col("interval"), INTERVAL_TEXT, 2)
    tem_ok = F.coalesce(tem.rlike(DECIMAL_TEXT) & tem.try_cast("decimal(10,3)").isNotNull(), F.lit(False))
    low_ok = F.coalesce(low.rlike(count_pattern) & low.try_cast("bigint").isNotNull(), F.lit(False))
    seconds = n.try_cast("bigint") * F.when(unit == "SECOND", 1).when(unit == "MINUTE", 60).when(unit == "HOUR", 3600)
    interval_ok = F.coalesce(F.col("interval").rlike(INTERVAL_TEXT) & (n.try_cast("bigint") > 0), F.lit(False))
    reason = (
        F.when(~tem_ok, "tem").when(~low_ok, "lowest_cnt").when(~interval_ok, "interval")
    )
    valid = reason.isNull()
    return rules.select(
        "rule_id",
        valid.alias("valid"),
        reason.alias("reason"),
        F.when(valid, tem.try_cast(tem_type)).alias("tem_value"),
        F.when(valid, low.try_cast("bigint")).alias("lowest_cnt_value"),
        F.when(valid, seconds).alias("window_seconds"),
        F.when(valid, interval_label(F.col("interval"))).alias("t_range"),
    )


def parse_rule(rule_id: int, tem: str | None, lowest_cnt: str | None, interval: str | None,
               count_pattern: str = COUNT_TEXT) -> AlertRule:
    """Check one set of alert arguments given as text (the rules of ``validate_rules``)."""
    t = (tem or "").strip()
    low = (lowest_cnt or "").strip()
    if not re.fullmatch(DECIMAL_TEXT, t):
        raise ValueError(f"tem is not a decimal number: {tem!r}")
    if not re.fullmatch(count_pattern, low):
        raise ValueError(f"lowest_cnt is not a count: {lowest_cnt!r}")
    m = re.fullmatch(INTERVAL_TEXT, interval or "")
    if not m or int(m.group(1)) <= 0:
        raise ValueError(f"interval is not '<n>' SECOND, MINUTE or HOUR: {interval!r}")
    label = (interval or "").replace(" ", "-").replace("'", "")
    return AlertRule(rule_id, Decimal(t).quantize(Decimal("0.001")), int(low),
                     int(m.group(1)) * UNIT_SECONDS[m.group(2)], label)


def alert_windows(readings: DataFrame, tem, lowest_cnt: int, window_seconds: int) -> DataFrame:
    """``deviceId, start_ms, cnt``: device windows with at least ``max(lowest_cnt, 1)`` readings at or above ``tem``.

    Windows are half-open and aligned to the epoch.  Cold readings stay in the
    input and only the count is conditional, so on a stream they still move
    the watermark.  A null temperature never counts.
    """
    size = window_seconds * 1000
    return (
        readings.groupBy("deviceId", floor_to(F.col("ts"), size).alias("start_ms"))
        .agg(F.count_if(F.col("tmp") >= F.lit(Decimal(str(tem)))).alias("cnt"))
        .where(F.col("cnt") >= F.lit(max(int(lowest_cnt), 1)))
    )


def threshold_alerts(readings: DataFrame, tem, lowest_cnt: int, window_seconds: int, t_range: str) -> DataFrame:
    """``deviceId, cnt, ts, t_range``; ``ts`` is the window end as a time without zone."""
    size = window_seconds * 1000
    return alert_windows(readings, tem, lowest_cnt, window_seconds).select(
        "deviceId", "cnt", ntz_from_millis(F.try_add(F.col("start_ms"), F.lit(size))).alias("ts"),
        F.lit(t_range).alias("t_range"),
    )


def alert_choices(readings: DataFrame, thresholds: range, counts: range, window_seconds: int) -> DataFrame:
    """``tem, lowest_cnt, alerts, devices``: what each choice of threshold and minimum count would raise.

    Each device window is counted once, for all thresholds together, and the
    totals of windows and devices are taken from those counts.  A device's
    windows of one hour are counted in one task, where most of them look alike.
    """
    start = floor_to(F.col("ts"), window_seconds * 1000)
    hot = readings.where(F.col("tmp") >= min(thresholds)).select(
        "deviceId", "tmp", start.alias("_start"), F.floor(start / HOUR_MS).alias("_hour"))
    most = [F.struct(F.lit(t).alias("tem"), F.least(F.count_if(F.col("tmp") >= t), F.lit(counts[-1])).cast("int").alias("_most"))
            for t in thresholds]
    windows = dealt(hot, "deviceId", "_hour").groupBy("deviceId", "_hour", "_start").agg(F.array(*most).alias("_reached"))
    reached = windows.select("deviceId", F.inline("_reached")).where(F.col("_most") >= counts[0])
    per_device = reached.groupBy("deviceId", "tem", "_most").agg(F.count(F.lit(1)).alias("_windows"))
    chosen = per_device.select("deviceId", "tem", "_windows", F.explode(F.sequence(F.lit(counts[0]), "_most")).alias("lowest_cnt"))
    raised = chosen.groupBy("deviceId", "tem", "lowest_cnt").agg(F.sum("_windows").alias("_windows")).groupBy(
        "tem", "lowest_cnt").agg(F.sum("_windows").alias("alerts"), F.count(F.lit(1)).alias("devices"))
    spark = readings.sparkSession
    choices = spark.createDataFrame([(t, c) for t in thresholds for c in counts], "tem int, lowest_cnt int")
    return choices.join(raised, ["tem", "lowest_cnt"], "left").fillna(0, ["alerts", "devices"])


def threshold_alerts_for_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """``rule_id, deviceId, cnt, ts, t_range`` for every valid one of the checked ``rules``, in one scan of the readings.

    Readings below the lowest threshold are dropped, the others counted per
    device, second and temperature.  Each rule is repeated for every whole
    degree from its threshold up, so counts meet only rules they can satisfy,
    in an equi-join that holds for any number of rules.

    A device's readings of one hour are dealt to one task, which counts all windows
    inside the hour.  Only windows that reach over the end of an hour are put together
    from several tasks.
    """
    valid = rules.where("valid").select(
        "rule_id", F.col("tem_value").alias("tem"), "t_range",
        F.greatest("lowest_cnt_value", F.lit(1)).alias("min_cnt"),
        (F.col("window_seconds") * 1000).alias("size_ms"),
    )
    lowest = valid.select(F.min("tem")).scalar()
    hot = readings.where(F.col("tmp") >= lowest).select(
        "deviceId", floor_to(F.col("ts"), 1000).alias("_second"), "tmp", floor_to(F.col("ts"), HOUR_MS).alias("_hour"))
    hot = dealt(hot, "deviceId", "_hour").groupBy("deviceId", "_hour", "_second", "tmp").agg(F.count(F.lit(1)).alias("_n"))
    first = F.greatest(F.floor("tem").cast("int"), F.lit(COLDEST))
    by_degree = valid.where(F.col("tem") <= HOTTEST + 1).withColumn(
        "degree", F.explode(F.sequence(F.least(first, F.lit(HOTTEST)), F.lit(HOTTEST)))
    )
    window = ["rule_id", "deviceId", "_start", "size_ms", "min_cnt", "t_range"]
    fits = F.lit(HOUR_MS) % F.col("size_ms") == 0
    last = F.try_add("_start", F.col("size_ms") - 1)
    inside = F.coalesce(fits | (floor_to(F.col("_start"), HOUR_MS) == floor_to(last, HOUR_MS)), F.lit(False))

    def met(some_rules: DataFrame) -> DataFrame:
        counts = hot.withColumn("degree", F.floor("tmp").cast("int")).join(some_rules, "degree").where("tmp >= tem")
        return counts.withColumn("_start", floor_to(F.col("_second"), F.col("size_ms")))

    whole = met(by_degree).where(inside).groupBy("_hour", *window).agg(F.sum("_n").alias("cnt")).drop("_hour")
    parted = met(by_degree.where(~fits)).where(~inside).groupBy(*window).agg(F.sum("_n").alias("cnt"))
    return (
        whole.unionByName(parted)
        .where(F.col("cnt") >= F.col("min_cnt"))
        .select("rule_id", "deviceId", F.col("cnt").cast("long").alias("cnt"),
                ntz_from_millis(F.try_add(F.col("_start"), F.col("size_ms"))).alias("ts"), "t_range")
    )


def alert_episodes(windows: DataFrame, window_seconds: int, windows_per_bucket: int = 4096) -> DataFrame:
    """Join a device's adjacent alert windows into episodes.

    ``windows`` has ``deviceId, start_ms, cnt`` (see ``alert_windows``).  An
    episode is a maximal run of windows each starting where the previous one
    ended.  Returns ``deviceId, start, end, windows, hot_readings`` with times
    without zone.

    Each window's predecessor, and then the start of its episode (the latest
    episode start at or before it), are found per bucket of
    ``windows_per_bucket`` windows and carried across buckets through one
    summary row per bucket, so a device with very many alerts is still spread
    over many tasks.
    """
    size = window_seconds * 1000
    bucket = F.floor(F.col("start_ms") / F.lit(size * windows_per_bucket))
    with_prev = previous_row(windows, ["deviceId"], "start_ms", bucket, carry=[])
    is_start = F.coalesce(F.try_add(F.col("prev_start_ms"), F.lit(size)) != F.col("start_ms"), F.lit(True))
    marked = with_prev.withColumn("_first", F.when(is_start, F.col("start_ms"))).withColumn("_bucket", bucket)

    upto_here = Window.partitionBy("deviceId", "_bucket").orderBy("start_ms").rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = marked.withColumn("_local_first", F.max("_first").over(upto_here))
    bucket_max = local.groupBy("deviceId", "_bucket").agg(F.max("_first").alias("_bmax"))
    before = Window.partitionBy("deviceId").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.select(
        F.col("deviceId").alias("_d"), F.col("_bucket").alias("_b"), F.max("_bmax").over(before).alias("_before")
    )
    tagged = local.join(
        carried, local["deviceId"].eqNullSafe(carried["_d"]) & (local["_bucket"] == carried["_b"])
    ).withColumn("_episode", F.coalesce("_local_first", "_before"))
    return (
        tagged.groupBy("deviceId", "_episode")
        .agg(F.max("start_ms").alias("_last"), F.count(F.lit(1)).alias("windows"),
             F.sum("cnt").alias("hot_readings"))
        .select("deviceId", ntz_from_millis(F.col("_episode")).alias("start"),
                ntz_from_millis(F.try_add(F.col("_last"), F.lit(size))).alias("end"),
                "windows", F.col("hot_readings").cast("long").alias("hot_readings"))
    )


def alert_outbox(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """One notification per alert: ``rule_id, deviceId, window_end, cnt, t_range, alert_key, at_all, at_users, body``.

    ``alert_key`` (device, window end, range) identifies the alert across
    retries so delivery can skip keys already sent.  Mentions come from the
    rule; a null list becomes empty.
    """
    mentions = rules.select(
        F.col("rule_id").alias("_rid"),
        F.col("at_all"),
        F.coalesce(F.col("at_users"), F.array().cast("array<string>")).alias("at_users"),
    )
    end_text = F.date_format(F.col("ts"), "yyyy-MM-dd HH:mm:ss")
    joined = alerts.join(mentions, alerts["rule_id"] == mentions["_rid"], "left").drop("_rid")
    return joined.select(
        "rule_id",
        "deviceId",
        F.col("ts").alias("window_end"),
        "cnt",
        "t_range",
        F.concat_ws("|", F.coalesce(F.col("deviceId"), F.lit("")), end_text, F.col("t_range")).alias("alert_key"),
        "at_all",
        "at_users",
        F.format_string(
            "Temperature alert: device %s had %d readings at or above the threshold in the %s window ending %s",
            F.coalesce(F.col("deviceId"), F.lit("(none)")), F.col("cnt"), F.col("t_range"), end_text,
        ).alias("body"),
    )
