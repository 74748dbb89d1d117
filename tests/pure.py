"""Plain-Python versions of the decoding and scoring rules, written independently of the library."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

INT_FIELDS = ["person_income", "loan_amnt", "label"]
DOUBLE_FIELDS = ["loan_int_rate", "loan_percent_income"]
TEXT_FIELDS = ["timestamp", "application_id", "person_home_ownership", "loan_intent", "previous_loan_defaults_on_file"]
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$")


def decode(value: bytes | None) -> dict:
    out = {f: None for f in INT_FIELDS + DOUBLE_FIELDS + TEXT_FIELDS}
    if value is None:
        return out
    try:
        obj = json.loads(value.decode("utf-8"))
    except Exception:
        return out
    if not isinstance(obj, dict):
        return out
    for f in INT_FIELDS:
        x = obj.get(f)
        if isinstance(x, int) and not isinstance(x, bool) and -(2**31) <= x < 2**31:
            out[f] = x
    for f in DOUBLE_FIELDS:
        x = obj.get(f)
        if isinstance(x, bool):
            continue
        if isinstance(x, (int, float)):
            out[f] = float(x)
        elif x in ("NaN", "Infinity", "-Infinity"):
            out[f] = float(x.replace("Infinity", "inf"))
    for f in TEXT_FIELDS:
        x = obj.get(f)
        if isinstance(x, str):
            out[f] = x
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            out[f] = str(x)
    return out


def event_time(text: str | None) -> dt.datetime | None:
    """UTC instant (naive) of ISO-8601 text, or None."""
    if text is None:
        return None
    m = ISO.match(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, se, fr, z = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0), int(((fr or ".0")[1:] + "000000")[:6]))
    except ValueError:
        return None
    if z and z != "Z":
        sign = 1 if z[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    return t


def finite(x) -> bool:
    return x is not None and not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))


def encode(row: dict, categories, numerics):
    """Feature vector of a record under stored vocabularies and moments, or None when it cannot be encoded."""
    x = []
    for c in categories:
        labels = list(c["labels"])
        v = row[c["name"]]
        if v not in labels:
            return None
        x += [1.0 if v == lab else 0.0 for lab in labels[:-1]]
    for n in numerics:
        v = row[n["name"]]
        if not finite(v):
            return None
        x.append((v - n["mean"]) / n["std"] if n["std"] not in (None, 0.0) and n["mean"] is not None else 0.0)
    return x


def sigmoid(m: float) -> float:
    return 1.0 / (1.0 + math.exp(-m)) if m > -700 else 0.0


def default_run(snaps: list[dict]) -> str:
    cand = [s for s in snaps if s["complete"] and s["weights"] is not None]
    runs = {}
    for s in cand:
        v, last = runs.get(s["query_id"], (set(), None))
        v.add(s["batch_id"])
        runs[s["query_id"]] = (v, max(last, s["written_at"]) if last else s["written_at"])
    return max(runs, key=lambda q: (len(runs[q][0]), runs[q][1]))


def restore_point(snaps: list[dict], query_id: str, before: int | None = None) -> dict | None:
    cand = [s for s in snaps if s["query_id"] == query_id and s["complete"] and s["weights"] is not None]
    if before is not None:
        cand = [s for s in cand if s["batch_id"] < before]
    return max(cand, key=lambda s: (s["batch_id"], s["written_at"])) if cand else None
