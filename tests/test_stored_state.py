"""Jobs that keep state over batches and restarts: totals, late readings, keyed tables, positions.

All readings and lines are made up.
"""

import os
import subprocess
import sys
import time
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from test_streaming import T0, _deliver
from sensorflow.plans import alerts, streams, telemetry
from sensorflow.schemas import PRICE_UPDATE, TEXT_LINE, TOPIC_RECORD
from sensorflow.session import STATE_STORE
from sensorflow.sources.tables import read_table
from sensorflow.streaming import jobs, stateful
from sensorflow.streaming.runner import LateRows, file_stream, run_available

BATCHES = [[(1, 1000, 10.0), (2, 1500, 5.0)], [(2, 5000, 10.0)], [(1, 2000, 20.0), (2, 5100, 11.0)],
           [(1, 86_400_000, 1.0)], [(2, 5200, 12.0), (1, 86_400_001, 2.0)]]


def delivered(spark, folder, batches=BATCHES, wrap=True):
    _deliver(f"{folder}/inbox", batches, wrap)
    return file_stream(spark, f"{folder}/inbox", TOPIC_RECORD, max_files_per_trigger=1)


def test_token_totals_count_on_over_a_restart(spark, scratch):
    lines = ["a b a", "", "a  c", "b a"]
    for i, line in enumerate(lines):
        spark.createDataFrame([("f", i, line)], TEXT_LINE).coalesce(1).write.parquet(f"{scratch}/inbox", mode="append")
        if i != 1:  # the second line waits for the next run
            got = streams.run_token_totals(spark, file_stream(spark, f"{scratch}/inbox", TEXT_LINE), f"{scratch}/job")
    tokens = Counter("a b a a  c b a".split(" ") + [""])
    assert sorted(map(tuple, got.collect())) == sorted((w, n) for w in tokens for n in range(1, tokens[w] + 1))


@pytest.fixture()
def plain_session(spark):
    """The session with Spark's own choice of state store."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    yield spark
    spark.conf.set(STATE_STORE, before)


def test_token_totals_need_no_setting_of_the_session(plain_session, scratch):
    plain_session.createDataFrame([("f", 0, "a b a")], TEXT_LINE).write.parquet(f"{scratch}/inbox")
    got = streams.run_token_totals(plain_session, file_stream(plain_session, f"{scratch}/inbox", TEXT_LINE), f"{scratch}/job")
    assert sorted(map(tuple, got.collect())) == [("a", 1), ("a", 2), ("b", 1)]


def test_timed_windows_need_no_setting_of_the_session(plain_session, scratch):
    store = plain_session.conf.get(STATE_STORE)
    events = [(b"1", b'{"ts":60,"node":"a"}', "n", 0, i, None, 0) for i in range(3)]
    plain_session.createDataFrame(events, TOPIC_RECORD).write.parquet(f"{scratch}/inbox")
    source = file_stream(plain_session, f"{scratch}/inbox", TOPIC_RECORD)
    got = streams.run_node_count_timers(plain_session, source, scratch, window_seconds=1, timeout_s=90).collect()
    assert sum(r.nodenum for r in got) == 3 and plain_session.conf.get(STATE_STORE) == store


@pytest.mark.parametrize("processor", [stateful.running_totals(), stateful.arrival_windows(1000)])
def test_processors_start_where_the_library_is_not_installed(processor, scratch):
    load = "import sys, pickle; pickle.load(sys.stdin.buffer).close(); assert 'sensorflow' not in sys.modules"
    elsewhere = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", load], input=cloudpickle.dumps(processor), cwd=scratch, env=elsewhere, check=True)


def test_timed_windows_close_without_further_input(spark, scratch):
    events = [(b"1", b'{"ts":%d,"node":%s}' % (ts, node), "n", 0, i, None, 0) for i, (ts, node) in enumerate(
        [(60, b'"a"'), (60, b'"b"'), (60, b"null"), (120, b'"a"')])]
    spark.createDataFrame(events, TOPIC_RECORD).write.parquet(f"{scratch}/inbox")
    source = file_stream(spark, f"{scratch}/inbox", TOPIC_RECORD)
    start = time.time()
    got = streams.run_node_count_timers(spark, source, scratch, window_seconds=2, timeout_s=90).collect()
    totals = defaultdict(int)
    for r in got:
        totals[r.ts] += r.nodenum
        assert start - 2 <= r.window_start.timestamp() <= time.time() and r.window_start.timestamp() % 2 == 0
    assert totals == {60: 2, 120: 1}


def test_late_and_timely_readings_add_up(spark, scratch):
    source = delivered(spark, scratch)
    got = sorted((r.ts - T0, r.late) for r in streams.run_late_split(spark, source, f"{scratch}/job").collect())
    late = {2000, 5200}
    assert got == sorted((t, t in late) for batch in BATCHES for _, t, _ in batch)


def test_late_rows_of_all_batches_are_counted(spark, scratch):
    batches = [[(1, 100_000, 1.0)]] + [[(1, 10 * i, 1.0), (1, 100_001 + i, 1.0)] for i in range(6)]
    source = delivered(spark, scratch, batches)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    listener = LateRows()
    spark.streams.addListener(listener)
    try:
        query = run_available(jobs.device_average_stream(source), f"{scratch}/checkpoint", path=f"{scratch}/out")
        assert listener.dropped_by(query) == 5  # the watermark of the first batch holds from the third on
    finally:
        spark.streams.removeListener(listener)
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


def test_daily_means_change_only_their_own_days(spark, scratch):
    source = delivered(spark, scratch)
    got = {(r.id, str(r.day)): (r.total, r.cnt) for r in streams.run_daily_means(spark, source, f"{scratch}/job").collect()}
    assert got == {(1, "2024-01-01"): (30, 2), (2, "2024-01-01"): (38, 4), (1, "2024-01-02"): (3, 2)}
    parts = [r.path for r in spark.read.parquet(f"{scratch}/job/daily_means/version=3").select(
        F.input_file_name().alias("path")).distinct().collect()]
    assert parts and all("part=2024-01-02" in p for p in parts)


def test_stored_means_equal_a_full_run(spark, odd):
    stored = streams.daily_mean_table_job(spark, odd)
    assert sorted(map(str, stored.collect())) == sorted(map(str, telemetry.avg_state_merge(spark, odd).collect()))


def test_current_temperature_is_never_replaced_by_an_older_one(spark, scratch):
    source = delivered(spark, scratch, wrap=False)
    got = {r.deviceId: (r.ts - T0, r.tmp) for r in streams.run_latest_temperatures(spark, source, f"{scratch}/job").collect()}
    assert got == {1: (86_400_001, 2), 2: (5200, 12)}


def test_price_table_rewrites_touched_parts_and_retries(spark, scratch):
    rows = [(i, i // 4, i % 7, f"n{i}", i) for i in range(40)] + [(50, 3, None, "lost", 1)]
    updates = spark.createDataFrame(rows, PRICE_UPDATE)
    from sensorflow.operators import prices

    write = prices.upsert_batches(f"{scratch}/table", f"{scratch}/quarantine")
    for epoch, batch in enumerate([3, 9, 0, 9, 1, 5, 2, 2, 4, 6, 7, 8]):
        for _ in range(1 + epoch % 2):  # every second one is run again
            write(updates.where(F.col("batch_id") == batch), epoch)
    got = {r.id: r.seq for r in prices.price_table(spark, f"{scratch}/table").collect()}
    assert got == {i % 7: i for i in range(40)}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_only_the_sink_that_failed_gets_a_batch_again(spark, scratch):
    taken, broken = [], [True]

    def second(batch, epoch_id):
        if broken.pop() if broken else False:
            raise RuntimeError("this sink fails once")
        taken.append(("second", epoch_id))

    write = jobs.fan_out({"first": lambda batch, epoch_id: taken.append(("first", epoch_id)), "second": second}, f"{scratch}/sent")
    rows = spark.range(3)
    with pytest.raises(RuntimeError):
        write(rows, 0)
    write(rows, 0)
    write(rows, 1)
    assert taken == [("first", 0), ("second", 0), ("first", 1), ("second", 1)]


def test_open_windows_are_those_not_emitted(spark, odd):
    held = streams.open_window_report(spark, odd).collect()
    sent = {(r.id, r.window_end) for r in streams.device_average_job(spark, odd).collect()}
    readings = telemetry.envelope_landing(spark, odd)
    newest = readings.agg(F.max("ts")).first()[0]
    wanted = defaultdict(lambda: [0, Decimal(0)])
    for r in readings.collect():
        end = r.ts - r.ts % 3000 + 3000
        if end > newest - 10:
            wanted[r.deviceId, end][0] += 1
            wanted[r.deviceId, end][1] += r.tmp
    assert {(r.id, int(r.window_end.timestamp() * 1000)): [r.cnt, r.total] for r in held} == dict(wanted)
    assert held and not sent & {(r.id, r.window_end) for r in held}


def mean(values):
    return (sum(values) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP) if values else None


def test_corrections_are_the_means_that_late_readings_change(spark, odd):
    late = Counter((r.partition, r.offset) for r in telemetry.late_reading_report(spark, odd).collect())
    windows = defaultdict(lambda: ([], []))
    for r in telemetry.envelope_landing(spark, odd).collect():
        windows[r.deviceId, r.ts // 3000 * 3000 + 3000][(r.partition, r.offset) in late].append(r.tmp)
    wanted = {key: (mean(a + b), mean(a), len(b)) for key, (a, b) in windows.items() if b and mean(a + b) != mean(a)}
    messages = []
    got = telemetry.average_corrections(spark, odd, publish=lambda m: messages.append(m.count())).collect()
    assert {(r.id, int(r.window_end.timestamp() * 1000)): (r.avgTemperature, r.published, r.late_cnt) for r in got} == wanted
    assert messages == [len(wanted)]


def test_alert_choices_fall_and_meet_the_alert_job(spark, odd):
    got = {(r.tem, r.lowest_cnt): (r.alerts, r.devices) for r in alerts.alert_tuning(spark, odd).collect()}
    raised = alerts.sql_alert_insert(spark, odd).collect()
    assert len(got) == 310 and got[50, 2] == (len(raised), len({r.deviceId for r in raised}))
    assert all(got[t, n][i] >= got[t + 1, n][i] for t in range(30, 60) for n in range(1, 11) for i in (0, 1))


def test_open_alerts_are_those_never_delivered(spark, odd):
    log = {r.alert_key: r for r in alerts.delivery_log(spark, odd).collect()}
    sent = []
    got = alerts.resend_alerts(spark, odd, send=lambda messages: sent.append(messages.count())).collect()
    assert {r.alert_key: (r.queued_at, r.attempts) for r in got} == {
        k: (r.queued_at, r.attempts) for k, r in log.items() if r.queued_at and not r.deliveries}
    assert sent == [len(got)]
    delays = alerts.delivery_delays(spark, odd).collect()
    assert sum(r.alerts for r in delays) == sum(r.queued_at is not None for r in log.values())
    assert sum(r.waiting for r in delays) == len(got)
