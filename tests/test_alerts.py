import json
from collections import defaultdict
from decimal import Decimal

import brute
import pytest

from sensorflow.operators import alerts as al
from sensorflow.operators import landing
from sensorflow.plans import alerts
from sensorflow.schemas import TOPIC_RECORD

T0 = 1704067200000


def test_alert_case_both_limits_inclusive(spark):
    msgs = [
        {"deviceId": 1, "tmp": 50.00, "ts": T0}, {"deviceId": 1, "tmp": 55.50, "ts": T0 + 4000},
        {"deviceId": 1, "tmp": 49.99, "ts": T0 + 5000}, {"deviceId": 1, "tmp": 30.00, "ts": T0 + 12000},
        {"deviceId": 2, "tmp": 59.00, "ts": T0 + 6000}, {"deviceId": 2, "tmp": None, "ts": T0 + 7000},
        {"deviceId": 2, "tmp": 59.00, "ts": T0 + 10000},
        {"deviceId": 3, "tmp": 49.995, "ts": T0 + 8000}, {"deviceId": 3, "tmp": 60.00, "ts": T0 + 9999},
    ]
    rows = [(None, json.dumps(m).encode(), "t", 0, i, None, 0) for i, m in enumerate(msgs)]
    readings = landing.alert_readings(spark.createDataFrame(rows, TOPIC_RECORD))
    got = sorted((r.deviceId, r.cnt, str(r.ts), r.t_range)
                 for r in al.threshold_alerts(readings, "50", 2, 10, "10-SECOND").collect())
    assert got == [("1", 2, "2024-01-01 00:00:10", "10-SECOND"), ("3", 2, "2024-01-01 00:00:10", "10-SECOND")]


def test_rule_validation(spark, sf001):
    got = {r.rule_id: r for r in alerts.rule_validation(spark, sf001).collect()}
    rules = {r["rule_id"]: r for r in brute.rows(sf001, "alert_rules")}
    for rid, rule in rules.items():
        try:
            parsed = al.parse_rule(rid, rule["tem"], rule["lowest_cnt"], rule["interval"])
        except ValueError as e:
            assert not got[rid].valid and str(e).split(" ")[0] == got[rid].reason
            continue
        g = got[rid]
        assert g.valid and g.reason is None
        assert (g.tem_value, g.lowest_cnt_value, g.window_seconds, g.t_range) == (
            parsed.tem, parsed.lowest_cnt, parsed.window_seconds, parsed.t_range)


def test_rule_text_checks():
    assert al.parse_rule(1, " 52 ", "2", "'10' SECOND").tem == Decimal("52.000")
    assert al.parse_rule(1, "45.5", "3", "'1' MINUTE").window_seconds == 60
    for bad in [("abc", "2", "'10' SECOND"), ("50", "x", "'10' SECOND"), ("50", "2", "'3' SECONDS"),
                (None, "2", "'10' SECOND"), ("50", "2", "'0' SECOND"), ("50", "2", "'10' second")]:
        with pytest.raises(ValueError):
            al.parse_rule(1, *bad)


def _brute_alerts(readings, tem, min_cnt, size_ms):
    groups = defaultdict(int)
    present = set()
    for r in readings:
        k = (r["deviceId"], r["ts"] - r["ts"] % size_ms)
        present.add(k)
        if r["tmp"] is not None and r["tmp"] >= tem:
            groups[k] += 1
    return {(d, s + size_ms): c for (d, s), c in groups.items() if c >= max(min_cnt, 1)}


def test_backfill_matches_brute_force(spark, sf01):
    readings = brute.alert_readings(sf01)
    rules = alerts.backfill_rules(spark, sf01).collect()
    assert rules
    got = defaultdict(dict)
    for r in alerts.threshold_alert_backfill(spark, sf01).collect():
        got[r.rule_id][(r.deviceId, int(r.ts.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000))] = r.cnt
    for rule in rules:
        assert got[rule.rule_id] == _brute_alerts(
            readings, rule.tem_value, rule.lowest_cnt_value, rule.window_seconds * 1000)


def test_sql_alert_equals_dataframe_alert(spark, sf01):
    sql = sorted(tuple(r) for r in alerts.sql_alert_insert(spark, sf01).collect())
    readings = landing.alert_readings(__import__("sensorflow.sources.tables", fromlist=["x"]).read_table(
        spark, sf01, "reading_records"))
    df = sorted(tuple(r) for r in al.threshold_alerts(readings, "50", 2, 10, "10-SECOND").collect())
    assert sql == df and len(sql) > 0


def test_alert_json_values(spark, sf001):
    for r in alerts.alert_json_records(spark, sf001).collect():
        assert r.key is None
        assert r.value == (
            '{"deviceId":' + (json.dumps(r.deviceId) if r.deviceId is not None else "null")
            + f',"cnt":{json.loads(r.value)["cnt"]},"ts":"{r.ts:%Y-%m-%d %H:%M:%S}","t_range":"10-SECOND"}}'
        )


def test_episodes_join_adjacent_windows(spark, sf01):
    readings = brute.alert_readings(sf01)
    windows = _brute_alerts(readings, Decimal(50), 2, 10_000)
    by_dev = defaultdict(list)
    for (d, end), c in windows.items():
        by_dev[d].append((end - 10_000, c))
    want = set()
    for d, ws in by_dev.items():
        ws.sort()
        start, last, n, hot = ws[0][0], ws[0][0], 1, ws[0][1]
        for s, c in ws[1:]:
            if s == last + 10_000:
                last, n, hot = s, n + 1, hot + c
            else:
                want.add((d, start, last + 10_000, n, hot))
                start, last, n, hot = s, s, 1, c
        want.add((d, start, last + 10_000, n, hot))
    import datetime

    def ms(t):
        return int(t.replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)

    got = {(r.deviceId, ms(r.start), ms(r.end), r.windows, r.hot_readings)
           for r in alerts.alert_episodes(spark, sf01).collect()}
    assert got == want


def test_outbox_keys_and_mentions(spark, sf001):
    out = alerts.alert_delivery_outbox(spark, sf001).collect()
    assert out
    for r in out:
        assert r.alert_key == f"{r.deviceId or ''}|{r.window_end:%Y-%m-%d %H:%M:%S}|{r.t_range}"
        assert r.at_users is not None and r.body
    assert len({(r.rule_id, r.deviceId, r.window_end) for r in out}) == len(out)
