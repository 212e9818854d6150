"""Inputs that must be refused or kept exactly, and tables stored as folders.  All messages are made up."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.decode import decode_envelope_readings, decode_flat_readings
from sensorflow.functions.numeric import instant_from_millis
from sensorflow.operators import landing
from sensorflow.operators.anomalies import device_profiles, flag_anomalies
from sensorflow.plans import alerts, streams, telemetry
from sensorflow.schemas import ALERT_RULE, TOPIC_RECORD
from sensorflow.sources.text import read_lines, read_numbered_lines
from sensorflow.streaming.runner import table_stream

GOOD = '{"deviceId":7,"tmp":45.10,"ts":1714953600123}'


def messages(spark, *texts):
    return spark.createDataFrame([(t.encode(),) for t in texts], "value binary")


@pytest.mark.parametrize("text,is_object", [
    (GOOD, True), (f" {GOOD}\n", True), (f"{GOOD} xyz", False), (GOOD * 2, False), (f"{GOOD},{GOOD}", False),
    (f"{GOOD},null", False), (GOOD.replace('"', "'"), False), (f"[{GOOD}]", False), ("", False), ("null", False),
    (GOOD.replace("45.10", "NaN"), False), (f"{GOOD}]", False), (f"{GOOD}]x", False), (f"{GOOD},1]x", False),
])
def test_one_json_object(spark, text, is_object):
    assert decode_flat_readings(messages(spark, text)).first().is_object is is_object


@pytest.mark.parametrize("written,ts", [
    ("17", 17), ('"17"', 17), ("-17", -17), ("17.0", None), ("1e3", None), ("true", None), ('"17.0"', None),
    ("9223372036854775807", 2**63 - 1), ("9223372036854775808", None),
])
def test_times_are_integers_or_digits(spark, written, ts):
    assert decode_flat_readings(messages(spark, GOOD.replace("1714953600123", written))).first().ts == ts


@pytest.fixture(scope="module")
def extreme(spark, tmp_path_factory):
    """Valid readings with times that no calendar, or no window end, can hold."""
    folder = str(tmp_path_factory.mktemp("extreme"))
    times = [1714953600123, 2 * 10**17, -2 * 10**17, 2**63 - 1, -(2**63)]
    for name, wrap in (("reading_records", "%s"), ("envelope_records", '{"msg":%s}')):
        rows = [(None, (wrap % GOOD.replace("1714953600123", str(ts))).encode(), name, 0, i,
                 datetime(2024, 5, 6, 8, 0, i), 0) for i, ts in enumerate(times * 2)]
        spark.createDataFrame(rows, TOPIC_RECORD).write.parquet(f"{folder}/{name}.parquet")
    rule = [(1, "45.1004", "1", "'10' SECOND", False, []), (2, "45.10", "1", "'10' SECOND", False, [])]
    spark.createDataFrame(rule, ALERT_RULE).write.parquet(f"{folder}/alert_rules.parquet")
    return folder


@pytest.mark.parametrize("job,rows", [
    (telemetry.reading_landing, 10), (telemetry.envelope_landing, 10), (telemetry.device_average_backfill, 5),
    (telemetry.avg_state_merge, None), (telemetry.overall_window_average, 5), (telemetry.late_reading_report, None),
    (telemetry.device_silence_report, None), (telemetry.ingest_delay_stats, 1), (telemetry.quarantine_report, 0),
    (telemetry.device_window_stats, 5), (telemetry.device_daily_average, 5), (alerts.alert_episodes, None),
    (alerts.missed_alerts, None), (alerts.alert_delivery_outbox, None), (telemetry.average_messages, 5),
])
def test_no_time_stops_a_job(spark, extreme, job, rows):
    got = job(spark, extreme).collect()
    assert rows is None or len(got) == rows


def test_thresholds_are_not_rounded(spark, extreme):
    assert {r.rule_id for r in alerts.threshold_alert_backfill(spark, extreme).collect()} == {2}


def test_strict_decoding_names_the_first_bad_message(spark):
    def records(*values):
        return spark.createDataFrame([(v and v.encode(), "t", 3, i) for i, v in enumerate(values)],
                                     "value binary, topic string, partition int, offset long").coalesce(1)

    fine = landing.classify_flat(records(GOOD, None, GOOD))
    assert landing.fail_on_rejected(fine).count() == 2 and landing.blocking_messages(fine).isEmpty()
    broken = landing.classify_flat(records(GOOD, None, "{", GOOD, "{}", GOOD))
    with pytest.raises(Exception, match="t/3 offset 2 is rejected: malformed"):
        landing.fail_on_rejected(broken).collect()
    assert [tuple(r) for r in landing.blocking_messages(broken).collect()] == [("t", 3, 2, "malformed", 3, 2)]


def test_envelope_needs_an_object_and_keeps_digits(spark):
    inner = '{"deviceId":7,"tmp":123456789012.123456,"ts":1714953600123}'
    quoted = '{"msg":"{\\"deviceId\\":7}"}'
    wrapped, text = decode_envelope_readings(messages(spark, f'{{"msg":{inner}}}', quoted)).collect()
    assert wrapped.has_msg and wrapped.tmp == Decimal("123456789012.123456")
    assert not text.has_msg and text.deviceId is None


def test_event_times_to_the_year_9999(spark):
    rows = spark.createDataFrame([(253402300799000,), (253402300800000,)], "ms long")
    last, beyond = rows.select(instant_from_millis(F.col("ms")).cast("string").alias("t")).collect()
    assert last.t == "9999-12-31 23:59:59" and beyond.t is None


def test_lines_end_at_line_feeds_only(spark, scratch):
    with open(f"{scratch}/lines.txt", "w", newline="") as f:
        f.write("a\rb\n\n")
    assert [r.value for r in read_lines(spark, scratch).collect()] == ["a\rb", ""]
    assert [(r.line_no, r.value) for r in read_numbered_lines(spark, scratch).collect()] == [(1, "a\rb"), (2, "")]


def test_devices_with_little_history_are_scored_by_the_fleet(spark):
    usual = [(1, 20.0 + i % 3) for i in range(40)]
    readings = spark.createDataFrame([*usual, (2, 21.0), (2, 90.0)], "deviceId long, tmp double")
    flagged = flag_anomalies(readings, device_profiles(readings)).collect()
    assert [(r.deviceId, r.tmp) for r in flagged] == [(2, 90.0)]


@pytest.fixture(scope="module")
def foldered(spark, sf001, tmp_path_factory):
    """The small tables with each record table dealt over four part files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("envelope_records", "reading_records", "text_lines"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        table.repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    streams.device_average_job, streams.threshold_alert_job, streams.running_word_count_job,
    streams.updating_device_average_job,
])
def test_streams_read_folders_like_files(spark, sf001, foldered, job):
    assert sorted(map(str, job(spark, foldered).collect())) == sorted(map(str, job(spark, sf001).collect()))


def test_fan_out_averages_windows_spread_over_batches(spark, sf001, foldered, scratch):
    source = table_stream(spark, foldered, "envelope_records", TOPIC_RECORD, max_files_per_trigger=1)
    received = streams.run_fan_out(spark, source, scratch).collect()
    wanted = telemetry.device_average_backfill(spark, sf001).collect()
    means = {(r[0], str(r.window_start)[:19]): r.avgTemperature for r in wanted}
    for sink in ("console", "topic"):
        got = {(r.id, str(r.window_start)[:19]): r.avgTemperature for r in received if r.sink == sink}
        assert got == means
