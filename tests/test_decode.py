from collections import Counter
from decimal import Decimal

import brute
from pyspark.sql import functions as F

from sensorflow.operators import landing
from sensorflow.plans import telemetry
from sensorflow.schemas import TOPIC_RECORD


def _records(spark, values, topic="plant.temperature"):
    rows = [(None, v, topic, 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_flat_decoding_cases(spark):
    values = [
        b'{"deviceId":1,"tmp":45.125,"ts":1}',
        b'{"deviceId":"1","tmp":"45.10","ts":"1"}',
        b'{"deviceId":1,"tmp":1000.00,"ts":1}',
        b'{"deviceid":1,"tmp":1,"ts":1}',
        b'{"msg":{"deviceId":1,"tmp":45.10,"ts":1}}',
        b'{bad',
        None,
        b'{"deviceId":"0007","tmp":38,"ts":5}',
        b'{"deviceId":7,"tmp":NaN,"ts":5}',
        b'{"deviceId":7,"tmp":-999.995,"ts":5}',
        b'{"deviceId":7,"tmp":1.5,"ts":5,"note":"\xff"}',
    ]
    got = landing.classify_flat(_records(spark, values)).select(
        "offset", "deviceId", "tmp", "ts", "reason", landing.flat_outcome().alias("outcome")
    ).orderBy("offset").collect()
    expect = [
        (1, Decimal("45.13"), 1, None, "valid"),
        (1, Decimal("45.10"), 1, None, "valid"),
        (1, None, 1, None, "bad_tmp"),
        (None, Decimal("1.00"), 1, "missing_field", "missing_field"),
        (None, None, None, "wrong_shape", "wrong_shape"),
        (None, None, None, "malformed", "malformed"),
        (None, None, None, "tombstone", "tombstone"),
        (7, Decimal("38.00"), 5, None, "valid"),
        (None, None, None, "malformed", "malformed"),
        (7, None, 5, None, "bad_tmp"),
        (None, None, None, "malformed", "malformed"),
    ]
    assert [tuple(r)[1:] for r in got] == expect


def test_envelope_decoding_cases(spark):
    values = [
        b'{"msg":{"deviceId":1,"tmp":45.1234567,"ts":1704067200000}}',
        b'{"deviceId":1,"tmp":45.10,"ts":1}',
        b'{"msg":{"deviceId":1,"ts":1}}',
        b'{"msg":{"deviceId":"0002","tmp":"1000.5","ts":"7"}}',
        b'{"msg":"text"}',
    ]
    got = landing.classify_envelope(_records(spark, values, "plant.temperature.msg")).select(
        "deviceId", "tmp", "ts", landing.envelope_outcome().alias("o")
    ).orderBy("offset").collect()
    assert [tuple(r) for r in got] == [
        (1, Decimal("45.123457"), 1704067200000, "valid"),
        (None, None, None, "wrong_shape"),
        (1, None, 1, "bad_tmp"),
        (2, Decimal("1000.500000"), 7, "valid"),
        (None, None, None, "wrong_shape"),
    ]


def test_decode_report_matches_row_by_row_check(spark, sf01):
    got = {(r.topic, r.partition, r.outcome): r.rows for r in telemetry.decode_report(spark, sf01).collect()}
    want = Counter()
    for r in brute.rows(sf01, "reading_records"):
        want[(r["topic"], r["partition"], brute.flat_outcome(r))] += 1
    for r in brute.rows(sf01, "envelope_records"):
        want[(r["topic"], r["partition"], brute.envelope_outcome(r))] += 1
    assert got == dict(want)


def test_flat_landing_matches_row_by_row_check(spark, sf01):
    got = sorted(
        (r.partition, r.offset, r.deviceId, r.tmp, r.ts)
        for r in telemetry.reading_landing(spark, sf01).collect()
    )
    want = sorted((r["partition"], r["offset"], r["deviceId"], r["tmp"], r["ts"]) for r in brute.flat_readings(sf01))
    assert got == want


def test_envelope_landing_on_odd_rows(spark, odd):
    got = sorted(
        (r.partition, r.offset, r.deviceId, r.tmp, r.ts)
        for r in telemetry.envelope_landing(spark, odd).collect()
    )
    want = sorted(
        (r["partition"], r["offset"], r["deviceId"], r["tmp"], r["ts"]) for r in brute.envelope_readings(odd)
    )
    assert got == want


def test_event_time_is_the_instant_of_ts(spark, sf001):
    df = telemetry.reading_landing(spark, sf001)
    bad = df.where(F.unix_millis("event_time") != F.col("ts")).count()
    assert bad == 0
