"""Plain-Python versions of the jobs, row by row, to check the Spark jobs against."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

INT_TEXT = re.compile(r"-?[0-9]+")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def not_json(literal: str):
    raise ValueError(f"{literal} is not JSON")


def parse(value: bytes | None):
    """(outcome-so-far, object): 'tombstone', 'malformed' or None with the decoded dict."""
    if value is None:
        return "tombstone", None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, parse_constant=not_json)
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    return None, obj


def as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and INT_TEXT.fullmatch(v):
        return int(v)
    return None


def as_decimal(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
            return None
        return Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
    if isinstance(v, str):
        try:
            d = Decimal(v.strip())
        except InvalidOperation:
            return None
        return d if d.is_finite() else None
    return None


def tmp2(v):
    d = as_decimal(v)
    if d is None:
        return None
    r = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return r if abs(r) <= Decimal("999.99") else None


def tmp6(v):
    d = as_decimal(v)
    return None if d is None else d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def flat_outcome(rec: dict) -> str:
    bad, obj = parse(rec["value"])
    if bad:
        return bad
    if isinstance(obj.get("msg"), dict):
        return "wrong_shape"
    if as_int(obj.get("deviceId")) is None or as_int(obj.get("ts")) is None:
        return "missing_field"
    if tmp2(obj.get("tmp")) is None:
        return "bad_tmp"
    return "valid"


def envelope_outcome(rec: dict) -> str:
    bad, obj = parse(rec["value"])
    if bad:
        return bad
    msg = obj.get("msg")
    if not isinstance(msg, dict):
        return "wrong_shape"
    if as_int(msg.get("deviceId")) is None or as_int(msg.get("ts")) is None:
        return "missing_field"
    if tmp6(msg.get("tmp")) is None:
        return "bad_tmp"
    return "valid"


def flat_readings(tables_dir: str) -> list[dict]:
    out = []
    for r in rows(tables_dir, "reading_records"):
        bad, obj = parse(r["value"])
        if bad:
            continue
        dev, ts = as_int(obj.get("deviceId")), as_int(obj.get("ts"))
        if dev is None or ts is None:
            continue
        out.append({"partition": r["partition"], "offset": r["offset"], "deviceId": dev,
                    "tmp": tmp2(obj.get("tmp")), "ts": ts, "timestamp": r["timestamp"]})
    return out


def envelope_readings(tables_dir: str, records: list[dict] | None = None) -> list[dict]:
    out = []
    for r in records if records is not None else rows(tables_dir, "envelope_records"):
        if envelope_outcome(r) != "valid":
            continue
        msg = json.loads(r["value"].decode("utf-8"))["msg"]
        out.append({"partition": r["partition"], "offset": r["offset"], "deviceId": as_int(msg["deviceId"]),
                    "tmp": tmp6(msg["tmp"]), "ts": as_int(msg["ts"]), "timestamp": r["timestamp"]})
    return out


def alert_readings(tables_dir: str) -> list[dict]:
    out = []
    for r in rows(tables_dir, "reading_records"):
        bad, obj = parse(r["value"])
        if bad:
            continue
        ts = as_int(obj.get("ts"))
        if ts is None:
            continue
        dev = obj.get("deviceId")
        if dev is not None and not isinstance(dev, str):
            dev = json.dumps(dev)
        out.append({"deviceId": dev, "tmp": tmp2(obj.get("tmp")), "ts": ts, "timestamp": r["timestamp"],
                    "partition": r["partition"], "offset": r["offset"]})
    return out


def mean2(values: list[Decimal]) -> Decimal:
    total = sum(values, Decimal(0))
    return (total / Decimal(len(values))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if values else None


def exact_mean2(total: Decimal, cnt: int) -> Decimal:
    from fractions import Fraction

    q = Fraction(total) / cnt * 100
    cents = math.floor(abs(q) + Fraction(1, 2))
    return Decimal(cents if q >= 0 else -cents) / 100


def window_means(readings: list[dict], size_ms: int, key: str | None = "deviceId") -> dict:
    groups = defaultdict(list)
    for r in readings:
        if r["tmp"] is None:
            continue
        groups[(r[key] if key else None, r["ts"] - r["ts"] % size_ms)].append(r["tmp"])
    return {k: (len(v), exact_mean2(sum(v, Decimal(0)), len(v))) for k, v in groups.items()}


def tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    if trimmed == "":
        return []
    return trimmed.split(" ")


def word_counts(tables_dir: str) -> Counter:
    c = Counter()
    for r in rows(tables_dir, "text_lines"):
        c.update(tokens(r["value"]))
    return c
