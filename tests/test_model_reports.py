"""Saved-model reports against plain-Python scoring of the archive."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from lendflow.plans import models, training
from tests import pure


@pytest.fixture(scope="module")
def env(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    snaps = [r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(d, "model_snapshots.parquet")).collect()]
    recs = [r.asDict() for r in spark.read.parquet(os.path.join(d, "loan_applications.parquet")).collect()]
    for r in recs:
        r["event"] = pure.event_time(r["timestamp"])
    return d, snaps, recs


def _scored(recs, snap):
    out = []
    for r in recs:
        x = pure.encode(r, snap["categories"], snap["numerics"])
        if x is None:
            continue
        m = float(np.dot(snap["weights"], x) + snap["intercept"])
        out.append(dict(r, margin=m, p=pure.sigmoid(m), pred=1 if m > 0 else 0))
    return out


@pytest.fixture(scope="module")
def restored(env):
    d, snaps, recs = env
    qid = pure.default_run(snaps)
    return qid, pure.restore_point(snaps, qid)


def test_default_run_and_restore(spark, env, restored):
    d, snaps, _ = env
    got = {r["query_id"]: (r["batch_id"], r["model_id"]) for r in models.snapshot_restore(spark, d).collect()}
    runs = {s["query_id"] for s in snaps}
    want = {q: (p["batch_id"], p["model_id"]) for q in runs if (p := pure.restore_point(snaps, q))}
    assert got == want
    before = {r["query_id"]: r["batch_id"] for r in models.snapshot_restore(spark, d, next_batch=3).collect()}
    assert before == {q: p["batch_id"] for q in runs if (p := pure.restore_point(snaps, q, 3))}


@pytest.mark.parametrize("which", ["default", "latest_run"])
def test_snapshot_scoring(spark, env, which):
    d, snaps, recs = env
    qid = pure.default_run(snaps) if which == "default" else max(snaps, key=lambda s: s["written_at"])["query_id"]
    snap = pure.restore_point(snaps, qid)
    want = sorted((r["application_id"] or "", r["label"] if r["label"] is not None else -99, round(r["margin"], 9)) for r in _scored(recs, snap))
    got = models.snapshot_scoring(spark, d, query_id=None if which == "default" else qid).collect()
    assert sorted((r["application_id"] or "", r["label"] if r["label"] is not None else -99, round(r["margin"], 9)) for r in got) == want
    assert all(r["prediction"] == (1 if r["margin"] > 0 else 0) for r in got)


def test_day_reports(spark, env, restored):
    d, _, recs = env
    rows = [r for r in _scored(recs, restored[1]) if r["label"] in (0, 1)]
    by_day = defaultdict(list)
    for r in rows:
        if r["event"] is not None:
            by_day[r["event"].date()].append(r)
    acc = {r["day"]: r for r in models.snapshot_accuracy_by_day(spark, d).collect()}
    auc = {r["day"]: r for r in models.snapshot_auc_by_day(spark, d).collect()}
    assert set(acc) == set(auc) == set(by_day)
    for day, rs in by_day.items():
        tp = sum(1 for r in rs if r["pred"] == 1 and r["label"] == 1)
        tn = sum(1 for r in rs if r["pred"] == 0 and r["label"] == 0)
        assert (acc[day]["tp"], acc[day]["tn"], acc[day]["fp"] + acc[day]["fn"]) == (tp, tn, len(rs) - tp - tn)
        pos = [r["margin"] for r in rs if r["label"] == 1]
        neg = [r["margin"] for r in rs if r["label"] == 0]
        if pos and neg:
            u = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
            assert abs(auc[day]["auc"] - u / (len(pos) * len(neg))) < 1e-12
        else:
            assert auc[day]["auc"] is None


def test_calibration_and_segments(spark, env, restored):
    d, _, recs = env
    rows = [r for r in _scored(recs, restored[1]) if r["label"] in (0, 1)]
    bins = defaultdict(list)
    for r in rows:
        bins[min(int(math.floor(10 * r["p"])), 9)].append(r)
    got = {r["bin"]: r for r in models.calibration_table(spark, d).collect()}
    assert set(got) == set(bins)
    for b, rs in bins.items():
        assert got[b]["rows"] == len(rs)
        assert abs(got[b]["mean_probability"] - np.mean([r["p"] for r in rs])) < 1e-12
    seg = {(r["person_home_ownership"], r["loan_intent"]): r for r in models.segment_accuracy(spark, d).collect()}
    groups = defaultdict(list)
    for r in rows:
        groups[(r["person_home_ownership"], r["loan_intent"])].append(r)
    assert set(seg) == set(groups)
    for k, rs in groups.items():
        assert seg[k]["rows"] == len(rs)
        assert abs(seg[k]["accuracy"] - np.mean([r["pred"] == r["label"] for r in rs])) < 1e-12


def test_top_risk(spark, env, restored):
    d, _, recs = env
    best = {}
    for r in _scored(recs, restored[1]):
        if r["application_id"] is None or r["event"] is None:
            continue
        k = (r["event"].date(), r["application_id"])
        cand = (r["p"], r["label"] if r["label"] is not None else -(10**9))
        best[k] = max(best.get(k, cand), cand)
    per_day = defaultdict(list)
    for (day, aid), (p, lab) in best.items():
        per_day[day].append((-p, aid))
    want = {(day, i + 1): aid for day, lst in per_day.items() for i, (_, aid) in enumerate(sorted(lst)[:20])}
    got = {(r["day"], r["rank"]): r["application_id"] for r in models.top_risk_applications(spark, d).collect()}
    assert got == want


def test_gradient(spark, env, restored):
    d, _, recs = env
    snap = restored[1]
    rows = [r for r in recs if r["label"] in (0, 1) and pure.encode(r, snap["categories"], snap["numerics"]) is not None]
    x = np.array([pure.encode(r, snap["categories"], snap["numerics"]) for r in rows])
    y = np.array([r["label"] for r in rows], dtype=float)
    w = np.array(snap["weights"])
    m = x @ w + snap["intercept"]
    r = 1 / (1 + np.exp(-m)) - y
    loss = np.mean(np.logaddexp(0, m) - y * m) + 0.00005 * w @ w
    got = {row["slot"]: row for row in models.logreg_gradient(spark, d).collect()}
    assert got[-1]["n"] == len(y) and abs(got[-1]["loss"] - loss) < 1e-12
    assert abs(got[-1]["gradient"] - r.mean()) < 1e-12
    for i in range(len(w)):
        assert abs(got[i]["gradient"] - ((r * x[:, i]).mean() + 1e-4 * w[i])) < 1e-12


def test_version_backtest(spark, env, restored):
    d, snaps, recs = env
    qid = restored[0]
    versions = {}
    for s in snaps:
        if s["query_id"] == qid and s["complete"] and s["weights"] is not None:
            if s["batch_id"] not in versions or s["written_at"] > versions[s["batch_id"]]["written_at"]:
                versions[s["batch_id"]] = s
    got = {r["batch_id"]: r for r in models.version_backtest(spark, d).collect()}
    assert set(got) == set(versions)
    for b, s in versions.items():
        rows = [r for r in _scored(recs, s) if r["label"] in (0, 1)]
        assert got[b]["scored"] == len(rows)
        if rows:
            assert abs(got[b]["accuracy"] - np.mean([r["pred"] == r["label"] for r in rows])) < 1e-12
            ll = np.mean([np.logaddexp(0, r["margin"]) - r["label"] * r["margin"] for r in rows])
            assert abs(got[b]["log_loss"] - ll) < 1e-9


def test_archive_backfill_against_numpy(spark, env):
    d, _, recs = env
    rows = [r for r in recs if r["event"] is not None]
    d0 = min(r["event"].date() for r in rows)
    for r in rows:
        r["b"] = (r["event"].date() - d0).days
    cats = ["person_home_ownership", "loan_intent", "previous_loan_defaults_on_file"]
    nums = ["person_income", "loan_amnt", "loan_int_rate", "loan_percent_income"]

    def fit_row(r):
        return all(r[c] is not None for c in cats) and all(pure.finite(r[n]) for n in nums) and r["label"] in (0, 1)

    b0 = [r for r in rows if r["b"] == 0 and fit_row(r)]
    categories = []
    for c in cats:
        counts = defaultdict(int)
        for r in b0:
            counts[r[c]] += 1
        categories.append({"name": c, "labels": [v for v, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]})
    numerics = [{"name": n, "mean": float(np.mean([r[n] for r in b0])), "std": float(np.std([r[n] for r in b0], ddof=1))} for n in nums]
    w, c = np.zeros(sum(len(x["labels"]) - 1 for x in categories) + len(nums)), 0.0
    want = {}
    model_id = 0
    for b in sorted({r["b"] for r in rows}):
        batch = [r for r in rows if r["b"] == b]
        use = [r for r in batch if fit_row(r) and pure.encode(r, categories, numerics) is not None]
        if not use:
            continue
        x = np.array([pure.encode(r, categories, numerics) for r in use])
        y = np.array([r["label"] for r in use], dtype=float)
        for _ in range(5):
            res = 1 / (1 + np.exp(-(x @ w + c))) - y
            w, c = w - (x.T @ res / len(y) + 1e-4 * w), c - res.mean()
        model_id += 1
        want[b] = (model_id, len(batch), len(batch) - len(use), float(np.mean(((x @ w + c) > 0) == y)))
    got = {r["batch_id"]: (r["model_id"], r["n_rows"], r["n_dropped"], r["accuracy"]) for r in training.archive_backfill_training(spark, d).collect()}
    assert set(got) == set(want)
    for b in want:
        assert got[b][:3] == want[b][:3] and abs(got[b][3] - want[b][3]) < 1e-12


def test_weight_history_and_slot_map(spark, env):
    d, snaps, _ = env
    latest = {}
    for s in snaps:
        if s["complete"] and s["weights"] is not None:
            k = (s["query_id"], s["batch_id"])
            if k not in latest or s["written_at"] > latest[k]["written_at"]:
                latest[k] = s
    got = {(r["query_id"], r["model_id"]): r for r in models.model_weight_history(spark, d).collect()}
    by_run = defaultdict(list)
    for s in latest.values():
        by_run[s["query_id"]].append(s)
    for q, vs in by_run.items():
        vs.sort(key=lambda s: (s["model_id"], s["batch_id"]))
        prev = None
        for s in vs:
            g = got[(q, s["model_id"])]
            assert abs(g["weight_norm"] - float(np.linalg.norm(s["weights"]))) < 1e-12
            theta = list(s["weights"]) + [s["intercept"]]
            if prev is None or len(prev) != len(theta):
                assert g["step_norm"] is None
            else:
                assert abs(g["step_norm"] - float(np.linalg.norm(np.subtract(theta, prev)))) < 1e-12
            prev = theta
    slots = models.snapshot_slot_map(spark, d).collect()
    writes = [s for s in snaps if s["complete"] and s["weights"] is not None]
    want_n = sum(sum(max(len(c["labels"]) - 1, 0) for c in (s["categories"] or [])) + len(s["numerics"] or []) for s in writes)
    assert len(slots) == want_n


def test_champion_selection(spark, env):
    d, snaps, recs = env
    stats = []
    for q in sorted({s["query_id"] for s in snaps}):
        p = pure.restore_point(snaps, q)
        if p is None:
            continue
        rows = [r for r in _scored(recs, p) if r["label"] in (0, 1)]
        acc = np.mean([r["pred"] == r["label"] for r in rows]) if rows else None
        ll = np.mean([np.logaddexp(0, r["margin"]) - r["label"] * r["margin"] for r in rows]) if rows else None
        stats.append((q, len(rows), acc, ll))
    stats.sort(key=lambda s: (s[3] is None, s[3] or 0.0, -(s[2] or 0.0), s[0]))
    got = models.champion_selection(spark, d).orderBy("rank").collect()
    assert [r["query_id"] for r in got] == [s[0] for s in stats]
    for r, s in zip(got, stats):
        assert r["scored"] == s[1] and abs(r["log_loss"] - s[3]) < 1e-9


def test_feature_drift(spark, env, restored, data_root):
    d = env[0]
    snap = restored[1]
    msgs = spark.read.parquet(os.path.join(d, "app_messages.parquet")).select("value").collect()
    by_day = defaultdict(list)
    for m in msgs:
        rec = pure.decode(bytes(m["value"]) if m["value"] is not None else None)
        t = pure.event_time(rec["timestamp"])
        if t is not None:
            by_day[t.date()].append(rec)
    got = {(r["day"], r["column_name"]): r for r in models.feature_drift_by_day(spark, d).collect()}
    for day, recs in by_day.items():
        for n in snap["numerics"]:
            vals = [r[n["name"]] for r in recs if pure.finite(r[n["name"]])]
            g = got[(day, n["name"])]
            assert g["rows"] == len(vals)
            if vals:
                assert abs(g["mean"] - np.mean(vals)) < 1e-6
                assert abs(g["mean_shift"] - (np.mean(vals) - n["mean"]) / n["std"]) < 1e-9
        for c in snap["categories"]:
            vals = [r[c["name"]] for r in recs if r[c["name"]] is not None]
            g = got[(day, c["name"])]
            assert g["rows"] == len(vals)
            if vals:
                assert abs(g["out_of_vocabulary_share"] - np.mean([v not in c["labels"] for v in vals])) < 1e-12
