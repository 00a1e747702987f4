"""Plain-Python decoders used as brute-force checks in the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

PAYMENT_TYPES = [("transaction_id", "s"), ("sender_national_id", "s"), ("sender_account", "s"),
                 ("receiver_account", "s"), ("amount_thb", "d"), ("merchant_category", "s"),
                 ("channel", "s"), ("event_timestamp", "s"), ("is_anomaly", "b"), ("anomaly_type", "s")]
PRICE_TYPES = [("ticker", "s"), ("trade_date", "s"), ("open", "d"), ("high", "d"), ("low", "d"),
               ("close", "d"), ("volume", "l"), ("ingested_at", "s"), ("is_correction", "b"),
               ("correction_for_date", "s")]

_INSTANT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?"
                      r"(Z|[+-]\d{2}:\d{2})?)?$")


def _convert(value, kind):
    if value is None:
        return None
    if kind == "s":
        if isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    if kind == "d":
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return None
        return float(value)
    if kind == "b":
        return value if isinstance(value, bool) else None
    if kind == "l":
        if isinstance(value, bool) or not isinstance(value, int):
            return None
        return value if -2**63 <= value < 2**63 else None
    raise ValueError(kind)


def decode(raw: bytes | None, types) -> dict:
    text = None if raw is None else raw.decode("utf-8")
    obj = None
    if text:
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
    if not isinstance(obj, dict):
        obj = {}
    out = {name: _convert(obj.get(name), kind) for name, kind in types}
    out["raw_text"] = text
    return out


def parse_instant(text):
    if text is None:
        return None
    m = _INSTANT.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        base = base - sign * dt.timedelta(hours=hh, minutes=mm)
    return base.replace(tzinfo=dt.timezone.utc)


def parse_date(text):
    if text is None or not re.match(r"^\d{4}-\d{2}-\d{2}$", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _non_finite(x):
    return x is not None and (math.isnan(x) or math.isinf(x))


def payment_reason(f) -> str | None:
    for name in ("transaction_id", "sender_national_id", "sender_account", "receiver_account", "amount_thb"):
        if f[name] is None:
            return f"missing {name}"
    if f["amount_thb"] <= 0:
        return "amount_thb must be positive"
    for name in ("merchant_category", "channel", "event_timestamp", "is_anomaly"):
        if f[name] is None:
            return f"missing {name}"
    if parse_instant(f["event_timestamp"]) is None:
        return "invalid event_timestamp"
    if _non_finite(f["amount_thb"]):
        return "amount_thb must be finite"
    return None


def price_reason(f) -> str | None:
    for name in ("ticker", "trade_date", "open", "high", "low", "close", "volume", "is_correction"):
        if f[name] is None:
            return f"missing {name}"
    if parse_date(f["trade_date"]) is None:
        return "invalid trade_date"
    if parse_instant(f["ingested_at"]) is None:
        return "invalid ingested_at"
    if any(_non_finite(f[n]) for n in ("open", "high", "low", "close")):
        return "price must be finite"
    return None
