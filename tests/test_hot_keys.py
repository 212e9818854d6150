"""One dominant key, date or second, spread over several buckets, gives the same rows as one bucket."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import alerts, prices
from sensorflow.operators.lateness import with_watermark_at_arrival
from sensorflow.sinks.files import write_by_date


def test_change_log_of_one_hot_id(spark):
    rows = [(1000 + 7 * i, 1, 1 if i % 10 else 2, "a", i // 3) for i in range(300)]
    updates = spark.createDataFrame([*rows, rows[5]], "seq long, batch_id long, id int, num string, price int")
    got = sorted(map(tuple, prices.change_log(updates, rows_per_bucket=20).collect()))
    expected, last = [], {}
    for seq, _, key, num, price in rows:
        before = last.get(key)
        expected.append((key, seq, num, price, before[1] if before else None, before != (num, price)))
        last[key] = (num, price)
    assert got == sorted(expected)
    assert prices.change_log(updates.limit(0)).count() == 0


def test_watermark_carried_over_seconds_and_hours(spark):
    start = datetime(2024, 5, 6, 8)
    rows = [(start + timedelta(seconds=i * 97 // 10), 0, i, (i * 7919) % 1000 + i) for i in range(900)]
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long, ts long")
    got = {r.offset: r.wm for r in with_watermark_at_arrival(df, 10).collect()}
    most = None
    for _, _, offset, ts in rows:
        assert got[offset] == (None if most is None else most - 10)
        most = ts if most is None else max(most, ts)


def test_dates_are_replaced_alone(spark, scratch):
    days = spark.range(2000).withColumn("day", F.when(F.col("id") < 1900, F.lit(date(2024, 5, 6))).otherwise(F.lit(date(2024, 5, 7))))
    write_by_date(days, f"{scratch}/out", F.col("day"))
    write_by_date(days.filter("id >= 1950"), f"{scratch}/out", F.col("day"))
    counts = {r.event_date: r["count"] for r in spark.read.parquet(f"{scratch}/out").groupBy("event_date").count().collect()}
    assert counts == {date(2024, 5, 6): 1900, date(2024, 5, 7): 50}


RULE = "rule_id long, tem string, lowest_cnt string, interval string, at_all boolean, at_users array<string>"


def test_alert_windows_are_counted_where_their_hour_is(spark, scratch):
    """Only windows that reach over the end of an hour are shuffled; these and all others are counted in full."""
    intervals = {1: ("'7' SECOND", 7), 2: ("'90' MINUTE", 5400), 3: ("'2' DAY", None), 4: ("'10' SECOND", 10), 5: ("'25' HOUR", 90_000)}
    times = [*range(-9_000_000, 100_000_000, 700_001), *range(3_590_000, 3_610_000, 900)]
    readings = spark.createDataFrame([("a", t) for t in times], "deviceId string, ts long").withColumn(
        "tmp", F.lit(51).cast("decimal(5,2)"))
    rules = spark.createDataFrame([(i, "50", "2", text, False, None) for i, (text, _) in intervals.items()], RULE)
    rules.write.parquet(f"{scratch}/rules")
    found = alerts.threshold_alerts_for_rules(readings, alerts.validate_rules(spark.read.parquet(f"{scratch}/rules")))
    wanted = Counter((i, (t // (1000 * s) + 1) * s) for i, (_, s) in intervals.items() if s for t in times)
    got = {(r.rule_id, round((r.ts - datetime(1970, 1, 1)).total_seconds())): r.cnt for r in found.collect()}
    assert got == {k: n for k, n in wanted.items() if n >= 2}
    with redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert "ENSURE_REQUIREMENTS" not in plan.getvalue().split("REPARTITION_BY_NUM")[0]
