import brute

from sensorflow.plans import telemetry

RECORDS = ("reading_records", "envelope_records", "node_records")


def _all(d):
    return [r for t in RECORDS for r in brute.rows(d, t)]


def test_reading_dedup(spark, odd):
    groups = {}
    for r in brute.rows(odd, "reading_records"):
        k = (r["partition"], False, r["key"], r["value"]) if r["key"] is not None else (r["partition"], True, r["offset"])
        if k not in groups or r["offset"] < groups[k]["offset"]:
            groups[k] = r
    want = sorted((r["partition"], r["offset"], r["key"], r["value"]) for r in groups.values())
    got = sorted((r.partition, r.offset, r.key, r.value) for r in telemetry.reading_dedup(spark, odd).collect())
    assert got == want
