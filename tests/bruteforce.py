"""Plain-Python statements of bronze parsing, for comparison with Spark."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
NUMERIC = ("Open", "High", "Low", "Close", "Dividends", "Stock Splits")


def _number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def _date(v):
    if not isinstance(v, str) or not _DATE.fullmatch(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def _volume(v):
    if isinstance(v, bool) or not isinstance(v, int) or not (-(2**63) <= v < 2**63):
        return None
    return v


def parse(payload: str) -> dict:
    """Date, Open, High, Low, Close, Volume, Dividends, Stock_Splits."""
    try:
        obj = json.loads(payload)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        obj = {}
    out = {"Date": _date(obj.get("Date"))}
    for k in NUMERIC:
        out[k.replace(" ", "_")] = _number(obj.get(k))
    out["Volume"] = _volume(obj.get("Volume"))
    return {k: out[k] for k in ("Date", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock_Splits")}


def round2(x):
    if x is None or x != x:
        return x
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def bad_fields(p: dict) -> list[str]:
    out = [] if p["Date"] is not None else ["Date"]
    out += [k for k in ("Open", "High", "Low", "Close") if p[k] is None or p[k] != p[k]]
    if p["Volume"] is None:
        out.append("Volume")
    return out
