import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sensorflow.operators import text
from sensorflow.plans import streams, telemetry
from sensorflow.schemas import TEXT_LINE, TOPIC_RECORD
from sensorflow.sources.tables import read_table
from sensorflow.streaming.runner import file_stream

T0 = 1704067200000

RECORD_ARROW = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                          ("partition", pa.int32()), ("offset", pa.int64()),
                          ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def _deliver(folder, batches, wrap):
    """Write one Parquet file per micro-batch with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for dev, t, tmp in batch:
            reading = {"deviceId": dev, "tmp": tmp, "ts": T0 + t}
            value = json.dumps({"msg": reading} if wrap else reading).encode()
            rows.append({"key": str(offset).encode(), "value": value, "topic": "t", "partition": 0, "offset": offset,
                         "timestamp": T0 + t, "timestampType": 0})
            offset += 1
        micros = [{**r, "timestamp": r["timestamp"] * 1000} for r in rows]
        plain = RECORD_ARROW.set(5, pa.field("timestamp", pa.int64()))
        table = pa.Table.from_pylist(micros, schema=plain).cast(RECORD_ARROW)
        path = f"{folder}/batch-{i:03d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (time.time() - 1000 + i, time.time() - 1000 + i))


def _run_average(spark, batches, scratch):
    inbox = f"{scratch}/inbox"
    _deliver(inbox, batches, wrap=True)
    source = file_stream(spark, inbox, TOPIC_RECORD, max_files_per_trigger=1)
    out = streams.run_device_average(spark, source, f"{scratch}/job")
    return {(r.id, int(r.window_end.timestamp() * 1000) - T0): r for r in out.collect()}


def test_watermark_closes_windows_at_end_plus_delay(spark, scratch):
    got = _run_average(spark, [[(1, 0, 30.0), (2, 3010, 40.0)]], scratch)
    assert (1, 3000) in got
    got = _run_average(spark, [[(1, 0, 30.0), (2, 3009, 40.0)]], scratch + "-b")
    assert (1, 3000) not in got


def test_late_row_dropped_one_batch_after_watermark(spark, scratch):
    batches = [[(1, 1000, 10.0)], [(2, 5000, 10.0)], [(2, 5100, 10.0)], [(1, 2000, 20.0)], [(2, 20000, 10.0)]]
    got = _run_average(spark, batches, scratch)
    assert got[(1, 3000)].avgTemperature == 10
    assert json.loads(got[(1, 3000)].content) == {"deviceId": 1, "avgTemperature": 10.0}
    assert '"avgTemperature":10.00' in got[(1, 3000)].content


def test_rows_behind_watermark_still_count_while_window_open(spark, scratch):
    batches = [[(1, 2500, 10.0)], [(1, 2600, 20.0)], [(1, 2700, 30.0)], [(1, 100, 40.0)], [(2, 20000, 1.0)]]
    got = _run_average(spark, batches, scratch)
    assert got[(1, 3000)].avgTemperature == 25


def test_stream_equals_batch_on_closed_windows(spark, sf001):
    streamed = {(r.id, r.window_end): r.avgTemperature for r in streams.device_average_job(spark, sf001).collect()}
    readings = telemetry.envelope_landing(spark, sf001)
    max_ts = readings.agg(F.max("ts")).first()[0]
    batch = {
        (r.id, r.window_end): r.avgTemperature
        for r in telemetry.device_average_backfill(spark, sf001)
        .where(F.unix_millis("window_end") <= max_ts - 10).collect()
    }
    assert streamed == batch


def test_alert_closed_by_cold_readings_only(spark, scratch):
    inbox = f"{scratch}/inbox"
    _deliver(inbox, [[(1, 0, 55.0), (1, 1000, 56.0)], [(2, 13000, 20.0)]], wrap=False)
    source = file_stream(spark, inbox, TOPIC_RECORD, max_files_per_trigger=1)
    got = streams.run_threshold_alert(spark, source, f"{scratch}/job").collect()
    assert [(r.deviceId, r.cnt, str(r.ts)) for r in got] == [("1", 2, "2024-01-01 00:00:10")]


def test_running_word_count_survives_restart(spark, sf001, scratch):
    lines = read_table(spark, sf001, "text_lines")
    inbox, job = f"{scratch}/inbox", f"{scratch}/job"
    lines.where("line_no <= 400").write.parquet(inbox, mode="append")
    streams.run_running_word_count(spark, file_stream(spark, inbox, TEXT_LINE), job)
    lines.where("line_no > 400").write.parquet(inbox, mode="append")
    final = streams.run_running_word_count(spark, file_stream(spark, inbox, TEXT_LINE), job)
    again = streams.run_running_word_count(spark, file_stream(spark, inbox, TEXT_LINE), job)
    want = {r.word: r.cnt for r in text.word_count(lines).collect()}
    assert {r.word: r.cnt for r in final.collect()} == want
    assert {r.word: r.cnt for r in again.collect()} == want


def test_update_mode_totals_never_decrease(spark, sf001, scratch):
    lines = read_table(spark, sf001, "text_lines")
    inbox = f"{scratch}/inbox"
    lines.where("line_no <= 300").write.parquet(inbox, mode="append")
    streams.run_running_word_count(spark, file_stream(spark, inbox, TEXT_LINE), f"{scratch}/job")
    lines.where("line_no > 300").write.parquet(inbox, mode="append")
    streams.run_running_word_count(spark, file_stream(spark, inbox, TEXT_LINE), f"{scratch}/job")
    updates = spark.read.parquet(f"{scratch}/job/updates")
    rows = sorted((r.word, r.batch_id, r.cnt) for r in updates.collect())
    for (w1, _, c1), (w2, _, c2) in zip(rows, rows[1:]):
        if w1 == w2:
            assert c2 >= c1
