"""Reports on rejected messages, silent devices and nodes, deliveries, missed alerts, and the archive of records."""

import json
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import brute
import pytest

from sensorflow.operators import nodes
from sensorflow.operators.deliveries import delivery_log
from sensorflow.plans import alerts, streams, telemetry
from sensorflow.schemas import ALERT_OUTBOX, DELIVERY_ATTEMPT, TOPIC_RECORD
from sensorflow.streaming.runner import file_stream


def instant(millis: int) -> datetime:
    return datetime.fromtimestamp(millis / 1000, timezone.utc)


def utc(value: datetime | None) -> datetime | None:
    return value and value.astimezone(timezone.utc)


def test_quarantine_counts_and_landed_rows_make_up_the_topics(spark, odd):
    want, landed = Counter(), Counter()
    for table, outcome in (("reading_records", brute.flat_outcome), ("envelope_records", brute.envelope_outcome)):
        flat = table == "reading_records"
        for r in brute.rows(odd, table):
            reason = outcome(r)
            if reason == "wrong_shape" and flat:
                _, message = brute.parse(r["value"])
                if None not in (brute.as_int(message.get("deviceId")), brute.as_int(message.get("ts"))):
                    reason = "valid"
            if reason == "valid" or (flat and reason == "bad_tmp"):
                landed[table] += 1
                continue
            hour = utc(r["timestamp"]).replace(minute=0, second=0, microsecond=0)
            want[r["topic"], "missing_field" if reason == "bad_tmp" else reason, hour] += 1
    got = {(r.topic, r.reason, utc(r.hour_start)): r.rows for r in telemetry.quarantine_report(spark, odd).collect()}
    assert got == want
    assert telemetry.reading_landing(spark, odd).count() == landed["reading_records"]
    assert telemetry.envelope_landing(spark, odd).count() == landed["envelope_records"]


@pytest.mark.parametrize("allowed", [60_000, 1_000_000])
def test_silent_devices(spark, odd, allowed):
    last = defaultdict(int)
    for r in brute.flat_readings(odd):
        last[r["deviceId"]] = max(last[r["deviceId"]], r["ts"])
    newest = max(last.values())
    want = {(d, instant(ts), newest - ts) for d, ts in last.items() if newest - ts > allowed}
    got = telemetry.device_silence_report(spark, odd, allowed).collect()
    assert {(r.deviceId, utc(r.last_event_time), r.gap_ms) for r in got} == want and len(got) == len(want)


def missing_cycles(events: list[tuple]) -> Counter:
    cycles, seen = {ts for ts, _ in events}, defaultdict(set)
    for ts, node in events:
        name = unicodedata.normalize("NFC", node or "").strip(" ")
        if name:
            seen["".join(c.lower() if c.isascii() else c for c in name)].add(ts)
    usual = {n: at for n, at in seen.items() if 2 * len(at) > len(cycles)}
    return Counter((n, ts, len(at)) for n, at in usual.items() for ts in cycles - at)


def test_delivery_log(spark, odd):
    def took(row: dict) -> bool:
        bad, reply = brute.parse(row["reply"].encode()) if row["reply"] is not None else ("none", None)
        code = None if bad else reply.get("errcode")
        return row["status"] == 200 and isinstance(code, (int, float)) and not isinstance(code, bool) and code == 0

    want = defaultdict(lambda: [None, 0, 0, None, None])
    for r in brute.rows(odd, "alert_outbox"):
        entry = want[r["alert_key"]]
        entry[0] = min(entry[0] or r["created_at"], r["created_at"])
    for r in {r["attempt_id"]: r for r in brute.rows(odd, "delivery_attempts")}.values():
        entry = want[r["alert_key"]]
        entry[1] += 1
        if took(r):
            entry[2:] = [entry[2] + 1, min(entry[3] or r["sent_at"], r["sent_at"]), max(entry[4] or r["sent_at"], r["sent_at"])]
    got = {r.alert_key: [utc(r.queued_at), *r[2:4], utc(r[4]), utc(r[5])] for r in alerts.delivery_log(spark, odd).collect()}
    assert got == dict(want)


def test_replies_that_do_not_deliver(spark):
    # Replies made up for this test.
    replies = ['{"errcode":0}', ' { "errmsg":"ok", "errcode" : 0 } ', '{"errcode":"0"}', '{"errcode":1}', '{"errCode":0}',
               '{"errcode":0', '{"errcode":0} x', '[{"errcode":0}]', '{"errcode":null}', '{"errcode":false}', "", None]
    at = datetime(2024, 5, 6)
    attempts = spark.createDataFrame([(i, str(i), at, 200, r) for i, r in enumerate(replies)], DELIVERY_ATTEMPT)
    got = delivery_log(spark.createDataFrame([], ALERT_OUTBOX), attempts).where("deliveries > 0").collect()
    assert {r.alert_key for r in got} == {"0", "1"}


def test_missed_alerts(spark, odd):
    readings = sorted(brute.alert_readings(odd), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    newest, counts = None, defaultdict(lambda: [0, 0])
    for r in readings:
        end = r["ts"] - r["ts"] % 10_000 + 10_000
        if r["tmp"] is not None and r["tmp"] >= Decimal(50):
            counts[r["deviceId"], end][0] += 1
            counts[r["deviceId"], end][1] += newest is None or newest < end + 2000
        newest = max(newest or r["ts"], r["ts"])
    want = {(d, n, instant(end).replace(tzinfo=None), "10-SECOND", on_time)
            for (d, end), (n, on_time) in counts.items() if n >= 2 > on_time}
    sent = []
    got = alerts.missed_alerts(spark, odd, publish=lambda records: sent.extend(records.collect()))
    assert want and {tuple(r) for r in got.collect()} == want
    assert sorted(json.loads(r.value)["cnt"] for r in sent) == sorted(row[1] for row in want)


def test_archive_holds_each_record_once_over_reruns(spark, odd, scratch):
    records = spark.read.schema(TOPIC_RECORD).parquet(f"{odd}/node_records.parquet").limit(3000)
    again = records.limit(500)
    records.repartition(3).write.parquet(f"{scratch}/in")
    first = streams.run_archive(spark, file_stream(spark, f"{scratch}/in", TOPIC_RECORD, max_files_per_trigger=1), f"{scratch}/out")
    wanted = records.dropDuplicates(["topic", "partition", "offset"])
    assert first.count() == wanted.count()
    again.write.mode("append").parquet(f"{scratch}/in")
    streams.run_archive(spark, file_stream(spark, f"{scratch}/in", TOPIC_RECORD), f"{scratch}/out")
    # The same input under a new checkpoint adds nothing either.
    archive = streams.archive_batches(f"{scratch}/out/records")
    archive(records, 0)
    rows = streams.read_archive(spark, f"{scratch}/out/records")
    assert rows.count() == wanted.count() and rows.select(*wanted.columns).exceptAll(wanted).count() == 0
    one = rows.first()
    assert one.record_date == utc(one.timestamp).date()
