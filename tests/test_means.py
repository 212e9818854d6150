from decimal import Decimal

import brute
from pyspark.sql import functions as F

from sensorflow.functions.numeric import rounded_mean
from sensorflow.operators import telemetry as tel
from sensorflow.plans import telemetry

T0 = 1704067200000


def _readings(spark, rows, tmp_type="decimal(5,2)"):
    return spark.createDataFrame(rows, f"deviceId long, tmp {tmp_type}, ts long")


def test_three_second_means_round_once_half_up(spark):
    rows = [
        (1, Decimal("30.00"), T0), (1, Decimal("30.01"), T0 + 2999), (1, Decimal("60.00"), T0 + 3000),
        (2, Decimal("45.10"), T0 + 1500), (3, Decimal("-30.00"), T0 + 100), (3, Decimal("-30.01"), T0 + 200),
    ]
    got = {
        (r.deviceId, r.window_start.timestamp() * 1000 - T0): r.avgTemperature
        for r in tel.window_means(_readings(spark, rows), 3000, ["deviceId"], 2).collect()
    }
    assert got == {(1, 0): Decimal("30.01"), (1, 3000): Decimal("60.00"), (2, 0): Decimal("45.10"),
                   (3, 0): Decimal("-30.01")}
    overall = {r.window_start.timestamp() * 1000 - T0: r.avgTemperature
               for r in tel.window_means(_readings(spark, rows), 3000, [], 2).collect()}
    assert overall == {0: Decimal("9.02"), 3000: Decimal("60.00")}


def test_no_double_rounding(spark):
    rows = [(1, Decimal("100.00"), T0)] + [(1, Decimal("0.00"), T0 + i % 1000) for i in range(20000)]
    got = tel.window_means(_readings(spark, rows), 3000, ["deviceId"], 2).first()
    assert got.avgTemperature == Decimal("0.00") and got.cnt == 20001


def test_rounded_mean_against_exact_fractions(spark):
    cases = [(Decimal("0.005"), 1), (Decimal("-0.005"), 1), (Decimal("10.000001"), 3), (Decimal("-1.234567"), 7),
             (Decimal("123456789.123456"), 99991), (Decimal("0"), 5)]
    df = spark.createDataFrame(cases, "t decimal(38,6), c long")
    got = [r.m for r in df.select(rounded_mean("t", "c", 6).alias("m")).collect()]
    assert got == [brute.exact_mean2(t, c) for t, c in cases]


def test_device_average_backfill_matches_brute_force(spark, sf01):
    want = brute.window_means(brute.envelope_readings(sf01), 3000)
    got = {
        (r.id, int(r.window_start.timestamp() * 1000)): (r.cnt, r.avgTemperature)
        for r in telemetry.device_average_backfill(spark, sf01).collect()
    }
    assert got == want


def test_daily_means_and_state_merge_agree(spark, sf01):
    merged = {(r.id, r.day): (r.cnt, r.avgTemperature) for r in telemetry.avg_state_merge(spark, sf01).collect()}
    readings = brute.envelope_readings(sf01)
    want = {}
    for (dev, start), v in brute.window_means(readings, 86_400_000).items():
        import datetime

        want[(dev, datetime.date(1970, 1, 1) + datetime.timedelta(days=start // 86_400_000))] = v
    assert merged == want


def test_overall_average_is_the_merge_of_partial_states(spark, sf01):
    row = telemetry.overall_average(spark, sf01).first()
    readings = brute.envelope_readings(sf01)
    total = sum((r["tmp"] for r in readings), Decimal(0))
    assert row.cnt == len(readings) and row.total == total
    assert row.avgTemperature == brute.exact_mean2(total, len(readings))


def test_flat_window_stats(spark, sf001):
    readings = brute.flat_readings(sf001)
    means = brute.window_means(readings, 60_000)
    got = telemetry.device_window_stats(spark, sf001).collect()
    assert {(r.deviceId, int(r.window_start.timestamp() * 1000)): (r.cnt, r.avg_tmp) for r in got} == means


def test_approximate_quantiles_are_within_rank_tolerance(spark, sf01):
    import math
    from collections import defaultdict

    groups = defaultdict(list)
    for r in brute.flat_readings(sf01):
        if r["tmp"] is not None:
            groups[(r["deviceId"], r["ts"] // 3_600_000 * 3_600_000)].append(r["tmp"])
    for r in telemetry.temperature_quantiles_approx(spark, sf01).collect():
        values = sorted(groups[(r.deviceId, int(r.hour_start.timestamp() * 1000))])
        assert r.cnt == len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            exact = math.ceil(q * len(values))
            tol = max(1, 0.01 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= tol


def test_distinct_devices_within_five_percent(spark, sf01):
    from collections import defaultdict

    groups = defaultdict(set)
    for r in brute.flat_readings(sf01):
        groups[r["ts"] // 3_600_000 * 3_600_000].add(r["deviceId"])
    for r in telemetry.distinct_devices_approx(spark, sf01).collect():
        exact = len(groups[int(r.hour_start.timestamp() * 1000)])
        assert abs(r.devices_approx - exact) <= 0.05 * exact


def test_late_readings_match_arrival_replay(spark, sf01):
    readings = sorted(brute.envelope_readings(sf01), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    want, seen_max, i = [], None, 0
    while i < len(readings):
        j = i
        key = (readings[i]["timestamp"], readings[i]["partition"], readings[i]["offset"])
        while j < len(readings) and (readings[j]["timestamp"], readings[j]["partition"], readings[j]["offset"]) == key:
            j += 1
        for r in readings[i:j]:
            if seen_max is not None:
                wm = seen_max - 10
                end = r["ts"] - r["ts"] % 3000 + 3000
                if end <= wm:
                    want.append((r["partition"], r["offset"], r["ts"], wm + 10 - r["ts"]))
        for r in readings[i:j]:
            seen_max = r["ts"] if seen_max is None else max(seen_max, r["ts"])
        i = j
    got = sorted((r.partition, r.offset, r.ts, r.lateness_ms) for r in telemetry.late_reading_report(spark, sf01).collect())
    assert got == sorted(want)


def test_device_activity_summary(spark, odd):
    from collections import defaultdict

    per = defaultdict(list)
    for r in brute.flat_readings(odd):
        per[r["deviceId"]].append(r)
    got = {r.deviceId: r for r in telemetry.device_activity_summary(spark, odd).collect()}
    assert set(got) == set(per)
    for dev, rs in per.items():
        tmps = [r["tmp"] for r in rs if r["tmp"] is not None]
        g = got[dev]
        assert g.readings == len(rs) and g.null_tmp == len(rs) - len(tmps)
        assert g.first_ts == min(r["ts"] for r in rs) and g.last_ts == max(r["ts"] for r in rs)
        assert g.avg_tmp == (brute.exact_mean2(sum(tmps, Decimal(0)), len(tmps)) if tmps else None)


def test_window_mean_plan_has_one_exchange_and_no_python(spark, sf01):
    plan = telemetry.device_average_backfill(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1 and "Python" not in plan
    scan = telemetry.device_average_backfill(spark, sf01)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<value:binary>" in scan or "value:binary" in scan


def test_state_merge_law(spark, sf001):
    readings = telemetry.envelope_landing(spark, sf001)
    states = tel.mean_states(readings, ["deviceId"], 3_600_000, 6)
    direct = tel.merge_states(states.withColumn("all", F.lit(1)), ["all"]).first()
    overall = tel.overall_mean(readings, 6).first()
    assert (direct.total, direct.cnt, direct.avgTemperature) == (overall.total, overall.cnt, overall.avgTemperature)
