"""Topic reports against plain-Python computations over the captured topic."""

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pytest

from lendflow.plans import archive, features, topic
from tests import pure

FIELDS = pure.INT_FIELDS + pure.DOUBLE_FIELDS + pure.TEXT_FIELDS
DECLARED = ["timestamp", "application_id", "person_income", "person_home_ownership", "loan_amnt", "loan_intent",
            "loan_int_rate", "loan_percent_income", "previous_loan_defaults_on_file", "label"]


@pytest.fixture(scope="module")
def msgs(spark, data_root):
    d = os.path.join(data_root, "odd")
    rows = [r.asDict() for r in spark.read.parquet(os.path.join(d, "app_messages.parquet")).collect()]
    for r in rows:
        r["key"] = bytes(r["key"]) if r["key"] is not None else None
        r["value"] = bytes(r["value"]) if r["value"] is not None else None
        r["rec"] = pure.decode(r["value"])
        r["ts"] = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return d, rows


def test_decode_errors(spark, msgs):
    d, rows = msgs
    want = defaultdict(lambda: [0, set()])
    for r in rows:
        nulls = sum(r["rec"][f] is None for f in FIELDS)
        s = "tombstone" if r["value"] is None else "empty" if len(r["value"]) == 0 else "undecodable" if nulls == 10 else "partial" if nulls else "ok"
        want[(r["partition"], s)][0] += 1
        if r["key"] is not None:
            want[(r["partition"], s)][1].add(r["key"])
    got = {(r["partition"], r["status"]): (r["messages"], r["distinct_keys"]) for r in topic.decode_errors_report(spark, d).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


class _Keys(list):
    """Member names of a parsed JSON object, in order."""


def test_schema_drift(spark, msgs):
    d, rows = msgs
    want = defaultdict(list)
    for r in rows:
        if r["value"] is None:
            continue
        try:
            obj = json.loads(r["value"].decode("utf-8"), object_pairs_hook=lambda kv: _Keys(k for k, _ in kv))
        except Exception:
            continue
        if not isinstance(obj, _Keys):
            continue
        for k in set(obj):
            if k not in DECLARED:
                want[k].append(r["ts"])
    got = {r["key_name"]: r for r in topic.schema_drift_report(spark, d).collect()}
    assert set(got) == set(want)
    for k, ts in want.items():
        g = got[k]
        assert g["messages"] == len(ts)
        assert g["first_seen"].astimezone(dt.timezone.utc).replace(tzinfo=None) == min(ts)
        lower = [c for c in DECLARED if c.lower() == k.lower()]
        assert g["declared_as"] == (lower[0] if lower else None)


def test_key_audit(spark, msgs):
    d, rows = msgs
    want = defaultdict(lambda: [0, set()])
    for r in rows:
        aid = r["rec"]["application_id"]
        if r["key"] is None:
            c = "null_key"
        elif aid is None:
            c = "no_id"
        else:
            k = r["key"].decode("utf-8", errors="replace")
            c = "match" if k == aid else "case_or_space" if k.strip().lower() == aid.strip().lower() else "mismatch"
        want[c][0] += 1
        if r["key"] is not None:
            want[c][1].add(r["key"])
    got = {r["key_class"]: (r["messages"], r["distinct_keys"]) for r in topic.message_key_audit(spark, d).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_event_time_quality(spark, msgs):
    d, rows = msgs
    want = defaultdict(list)
    for r in rows:
        text = r["rec"]["timestamp"]
        if text is None:
            continue
        et = pure.event_time(text)
        if et is None:
            want[(r["ts"].date(), "unparsed")].append(None)
            continue
        lag = (r["ts"] - et).total_seconds()
        c = "ahead" if lag < 0 else "late" if lag > 3600 else "on_time"
        want[(r["ts"].date(), c)].append(lag)
    got = {(r["day"], r["lag_class"]): (r["messages"], r["max_lag_seconds"]) for r in topic.event_time_quality(spark, d).collect()}
    assert set(got) == set(want)
    for k, lags in want.items():
        assert got[k][0] == len(lags)
        if k[1] == "unparsed":
            assert got[k][1] is None
        else:
            assert abs(got[k][1] - max(lags)) < 1e-6


def test_daily_batch_counts_add_up(spark, msgs):
    d, rows = msgs
    got = topic.daily_batch_counts(spark, d).orderBy("batch_id").collect()
    days = sorted({r["ts"].date() for r in rows})
    assert [r["batch_id"] for r in got] == list(range((days[-1] - days[0]).days + 1))
    per_day = Counter((r["ts"].date() - days[0]).days for r in rows)
    for r in got:
        assert r["messages"] == per_day.get(r["batch_id"], 0)
        assert r["messages"] == r["undecodable"] + r["unknown_category"] + r["bad_numeric_or_label"] + r["usable"]
        undec = sum(1 for x in rows if (x["ts"].date() - days[0]).days == r["batch_id"] and all(x["rec"][f] is None for f in FIELDS))
        assert r["undecodable"] == undec


def test_vocabulary_shift(spark, msgs):
    d, rows = msgs
    days = sorted({r["ts"].date() for r in rows})
    cats = ["person_home_ownership", "loan_intent", "previous_loan_defaults_on_file"]
    nums = ["person_income", "loan_amnt", "loan_int_rate", "loan_percent_income"]
    per = defaultdict(lambda: defaultdict(Counter))
    for r in rows:
        x = r["rec"]
        if all(x[c] is not None for c in cats) and all(pure.finite(x[n]) for n in nums) and x["label"] in (0, 1):
            b = (r["ts"].date() - days[0]).days
            for c in cats:
                per[b][c][x[c]] += 1
    got = {(r["batch_id"], r["column_name"]): r for r in features.vocabulary_shift_by_batch(spark, d).collect()}
    first = min(per)
    for b in per:
        for c in cats:
            vocab = [v for v, _ in sorted(per[b][c].items(), key=lambda kv: (-kv[1], kv[0]))]
            first_vocab = [v for v, _ in sorted(per[first][c].items(), key=lambda kv: (-kv[1], kv[0]))]
            g = got[(b, c)]
            assert list(g["vocabulary"]) == vocab and g["width"] == len(vocab) - 1 and g["same_as_first"] == (vocab == first_vocab)
    assert len(got) == len(per) * 3


def test_approximate_reports_within_bounds(spark, msgs, data_root):
    d, rows = msgs
    per_day = defaultdict(list)
    for r in rows:
        et = pure.event_time(r["rec"]["timestamp"])
        if r["rec"]["application_id"] is not None and et is not None:
            per_day[et.date()].append(r["rec"]["application_id"])
    got = {r["day"]: r for r in topic.approx_distinct_applications_per_day(spark, d).collect()}
    assert set(got) == set(per_day)
    for day, ids in per_day.items():
        exact = len(set(ids))
        assert got[day]["messages"] == len(ids)
        assert abs(got[day]["approx_distinct_ids"] - exact) <= (2 if exact < 40 else 0.05 * exact)
    recs = [r.asDict() for r in spark.read.parquet(os.path.join(d, "loan_applications.parquet")).collect()]
    pct = archive.approx_numeric_percentiles(spark, d).collect()
    for r in pct:
        vals = sorted(float(x[r["column_name"]]) for x in recs if x[r["column_name"]] is not None and not (isinstance(x[r["column_name"]], float) and math.isnan(x[r["column_name"]])))
        n = len(vals)
        assert r["n"] == n and r["value"] in vals
        lo = vals.index(r["value"]) + 1
        hi = n - vals[::-1].index(r["value"])
        target = math.ceil(r["p"] * n)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_events_props(spark, data_root):
    d = os.path.join(data_root, "odd")
    ev = spark.read.parquet(os.path.join(d, "events.parquet")).select("event_id", "props").collect()
    got = topic.events_props_decode(spark, d).collect()
    assert len(got) == len(ev)
    want = Counter()
    for r in ev:
        try:
            o = json.loads(r["props"]) if r["props"] is not None else None
        except Exception:
            o = None
        k = o.get("k") if isinstance(o, dict) else None
        k = k if isinstance(k, int) and not isinstance(k, bool) and -(2**63) <= k < 2**63 else None
        want[(r["event_id"], k, isinstance(o, dict))] += 1
    assert Counter((r["event_id"], r["k"], r["props_object"]) for r in got) == want
