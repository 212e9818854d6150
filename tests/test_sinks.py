import json
import os

import pytest
from pyspark.sql import functions as F

from sensorflow.plans import alerts
from sensorflow.schemas import ALERT_SINK
from sensorflow.sinks import jdbc, webhook
from sensorflow.sinks.console import labelled


def test_signature_vector():
    # Made-up secret, for the test only.
    assert webhook.signature("test-secret", 1704067200000) == "b9nwpCFXH90betb3D72%2FUTR2KHRokhkqRRZ3PB7r2%2Bg%3D"


def test_delivery_skips_delivered_keys(spark, sf001, scratch):
    outbox = alerts.alert_delivery_outbox(spark, sf001)
    log = f"{scratch}/sent"
    os.makedirs(log)
    # Made-up secret, for the test only.
    with open(f"{scratch}/secret", "w") as f:
        f.write("test-secret\n")
    secret = webhook.secret_from_file(f"{scratch}/secret")

    def fake_send(url, payload, folder=log):
        name = payload["text"]["content"].replace("/", "_")[:150] + str(abs(hash(url)))
        with open(os.path.join(folder, name), "w") as f:
            json.dump({"url": url, "payload": payload}, f)
        return 200, '{"errcode":0,"errmsg":"ok"}'

    def run(send):
        url = "https://chat.invalid/robot/send?access_token=x"
        return webhook.deliver_open(outbox, f"{scratch}/delivered", url, secret, send, retries=0)

    def half_refused(url, payload):
        if "device 7 " in payload["text"]["content"]:
            return 200, '{"errcode":310000}'
        return fake_send(url, payload)

    def broken(url, payload):
        if "device 7 " in payload["text"]["content"]:
            raise RuntimeError("this task fails")
        return fake_send(url, payload)

    keys = {r.alert_key for r in outbox.select("alert_key").distinct().collect()}
    of_device_7 = {k for k in keys if k.startswith("7|")}
    with pytest.raises(Exception, match="this task fails"):
        run(broken)
    sent = {r.alert_key for r in webhook.read_log(spark, f"{scratch}/delivered").collect()}
    first = {r.alert_key for r in run(half_refused).collect()}
    assert of_device_7 and first == keys - sent
    assert {r.alert_key for r in run(fake_send).collect()} == of_device_7
    assert run(fake_send).count() == 0
    sample = json.load(open(os.path.join(log, os.listdir(log)[0])))
    assert "timestamp=" in sample["url"] and "sign=" in sample["url"] and "test-secret" not in sample["url"]


def test_merge_statement():
    sql = jdbc.merge_statement("prices", "prices_staging", "id", ["id", "num", "price", "seq"])
    assert sql.startswith("MERGE INTO prices t USING prices_staging s ON t.id = s.id")
    assert "UPDATE SET num = s.num, price = s.price, seq = s.seq" in sql


def test_upserts_keep_newer_rows():
    columns = ["id", "num", "seq"]
    merge = jdbc.merge_statement("prices", "staged", "id", columns, version="seq")
    assert "WHEN MATCHED AND s.seq > t.seq THEN UPDATE" in merge
    mysql = jdbc.mysql_upsert_statement("prices", "staged", "id", ["seq", "id", "num"], version="seq")
    assert mysql.endswith(
        "UPDATE prices.num = IF(s.seq > prices.seq, s.num, prices.num), "
        "prices.seq = IF(s.seq > prices.seq, s.seq, prices.seq)"
    )


def test_refusal_in_a_successful_answer():
    assert webhook.is_accepted(200, '{"errcode":0,"errmsg":"ok"}')
    for status, reply in [(200, '{"errcode":310000,"errmsg":"sign not match"}'), (200, "<html>"), (200, "{}"), (200, "[0]"),
                          (200, '{"errcode":"0"}'), (200, '{"errcode":false}'), (500, '{"errcode":0}'), (None, None)]:
        assert not webhook.is_accepted(status, reply)


def test_insert_by_position_casts(spark):
    df = spark.createDataFrame([(7, 3, "2024-01-01 00:00:10", "10-SECOND")], "a int, b int, c string, d string")
    df = df.withColumn("c", F.to_timestamp("c"))
    out = alerts.insert_by_position(df, ALERT_SINK)
    assert out.schema == ALERT_SINK
    assert str(out.first().ts) == "2024-01-01 00:00:10"


def test_labelled_rows(spark):
    df = labelled(spark.createDataFrame([(1,)], "x int"), "origin")
    assert df.columns == ["label", "x"] and df.first().label == "origin"


def test_landing_rerun_replaces_dates(spark, sf001, scratch):
    from sensorflow.operators.landing import classify_flat
    from sensorflow.sinks.files import read_landed, write_landing
    from sensorflow.sources.tables import read_table

    classified = classify_flat(read_table(spark, sf001, "reading_records"))
    write_landing(classified, f"{scratch}/landed")
    write_landing(classified, f"{scratch}/landed")
    for outcome, reason in (("valid", "reason is null"), ("rejected", "reason is not null")):
        wanted = classified.where(reason).select("partition", "offset")
        landed = read_landed(spark, f"{scratch}/landed", outcome, wanted.schema)
        assert landed.count() == wanted.count() and landed.exceptAll(wanted).isEmpty()


def test_text_files_read_as_numbered_lines(spark, scratch):
    from sensorflow.operators.text import word_count
    from sensorflow.sources.text import read_lines, read_numbered_lines

    with open(f"{scratch}/a.txt", "w") as f:
        f.write("hello word\nhello fink\nhello java\n")
    numbered = sorted((r.line_no, r.value) for r in read_numbered_lines(spark, f"{scratch}/a.txt").collect())
    assert numbered == [(1, "hello word"), (2, "hello fink"), (3, "hello java")]
    counts = {r.word: r.cnt for r in word_count(read_lines(spark, f"{scratch}/a.txt")).collect()}
    assert counts == {"hello": 3, "word": 1, "fink": 1, "java": 1}
