"""Further queries against plain-Python computations on the odd and sf0.01 tables."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from lendflow.functions.decode import decode_json
from lendflow.plans import archive, models, streams, topic, training
from tests import pure

CATS = ["person_home_ownership", "loan_intent", "previous_loan_defaults_on_file"]
NUMS = ["person_income", "loan_amnt", "loan_int_rate", "loan_percent_income"]


@pytest.fixture(scope="module")
def odd(spark, data_root):
    d = os.path.join(data_root, "odd")
    recs = [r.asDict() for r in spark.read.parquet(os.path.join(d, "loan_applications.parquet")).collect()]
    snaps = [r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(d, "model_snapshots.parquet")).collect()]
    for r in recs:
        r["event"] = pure.event_time(r["timestamp"])
    return d, recs, snaps


def _points(r):
    rules = [
        ("prior_default", 50, r["previous_loan_defaults_on_file"] == "Yes"),
        ("high_ratio", 25, pure.finite(r["loan_percent_income"]) and r["loan_percent_income"] > 0.4),
        ("high_rate", 15, pure.finite(r["loan_int_rate"]) and r["loan_int_rate"] > 15),
        ("low_income", 20, r["person_income"] is not None and r["person_income"] < 30000),
        ("renter", 10, r["person_home_ownership"] == "RENT"),
        ("personal_or_medical", 5, r["loan_intent"] in ("PERSONAL", "MEDICAL")),
    ]
    return rules


def test_rule_hit_rates(spark, odd):
    d, recs, _ = odd
    rows = [r for r in recs if r["label"] in (0, 1)]
    got = {r["rule"]: r for r in archive.rule_hit_rates(spark, d).collect()}
    assert len(got) == 6
    for i, (name, pts, _) in enumerate(_points(rows[0])):
        fired = [r for r in rows if _points(r)[i][2]]
        rest = [r for r in rows if not _points(r)[i][2]]
        g = got[name]
        assert (g["points"], g["fired"]) == (pts, len(fired))
        assert abs(g["fired_share"] - len(fired) / len(rows)) < 1e-12
        assert g["default_rate_fired"] == (pytest.approx(np.mean([r["label"] for r in fired])) if fired else None)
        assert g["default_rate_not_fired"] == (pytest.approx(np.mean([r["label"] for r in rest])) if rest else None)


def test_scorecard_baseline(spark, odd):
    d, recs, _ = odd
    timed = [r for r in recs if r["event"] is not None]
    d0 = min(r["event"].date() for r in timed)
    groups = defaultdict(list)
    for r in timed:
        if r["label"] in (0, 1):
            groups[(r["event"].date() - d0).days].append(r)
    got = {r["batch_id"]: r for r in archive.scorecard_baseline_accuracy(spark, d).collect()}
    assert set(got) == set(groups)
    for b, rs in groups.items():
        right = sum((1 if sum(p for _, p, f in _points(r) if f) > 60 else 0) == r["label"] for r in rs)
        pos = sum(r["label"] for r in rs)
        assert got[b]["rows"] == len(rs)
        assert abs(got[b]["rule_accuracy"] - right / len(rs)) < 1e-12
        assert abs(got[b]["majority_accuracy"] - max(pos, len(rs) - pos) / len(rs)) < 1e-12


def test_quarantine_and_latest_state(spark, odd):
    d, recs, snaps = odd
    p = pure.restore_point(snaps, pure.default_run(snaps))
    want = Counter()
    for r in recs:
        for c in p["categories"]:
            if r[c["name"]] not in c["labels"]:
                want[(r["application_id"], c["name"], r[c["name"]])] += 1
                break
    got = Counter((r["application_id"], r["reason"], r["bad_value"]) for r in models.invalid_category_quarantine(spark, d).collect())
    assert got == want
    versions = Counter(r["application_id"] for r in recs if r["application_id"] is not None)
    latest = {}
    for r in recs:
        if r["application_id"] is None:
            continue
        k = r["event"] or dt.datetime.min
        if r["application_id"] not in latest or k > latest[r["application_id"]]:
            latest[r["application_id"]] = k
    rows = archive.latest_application_state(spark, d).collect()
    assert len(rows) == len(versions)
    for r in rows:
        assert r["versions"] == versions[r["application_id"]]
        assert (pure.event_time(r["timestamp"]) or dt.datetime.min) == latest[r["application_id"]]


def test_warm_start(spark, odd):
    d, recs, snaps = odd
    p = pure.restore_point(snaps, pure.default_run(snaps))
    timed = [r for r in recs if r["event"] is not None]
    d0 = min(r["event"].date() for r in timed)
    w, c, mid = np.array(p["weights"]), p["intercept"], p["model_id"]
    want = {}
    for b in sorted({(r["event"].date() - d0).days for r in timed}):
        batch = [r for r in timed if (r["event"].date() - d0).days == b]
        use = [r for r in batch if r["label"] in (0, 1) and pure.encode(r, p["categories"], p["numerics"]) is not None]
        if not use:
            continue
        x = np.array([pure.encode(r, p["categories"], p["numerics"]) for r in use])
        y = np.array([r["label"] for r in use], dtype=float)
        for _ in range(5):
            res = 1 / (1 + np.exp(-(x @ w + c))) - y
            w, c = w - (x.T @ res / len(y) + 1e-4 * w), c - res.mean()
        mid += 1
        want[b] = (mid, len(batch), len(batch) - len(use), np.mean(((x @ w + c) > 0) == y), w.copy())
    got = {r["batch_id"]: r for r in training.snapshot_warm_start_training(spark, d).collect()}
    assert set(got) == set(want)
    for b, (m, n, dropped, acc, wb) in want.items():
        g = got[b]
        assert (g["model_id"], g["n_rows"], g["n_dropped"]) == (m, n, dropped)
        assert abs(g["accuracy"] - acc) < 1e-12 and np.allclose(g["weights"], wb, atol=1e-10)


def test_full_batch_is_optimal(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    out = {r["slot"]: r for r in training.full_batch_logreg(spark, d).collect()}
    fv = [r for r in spark.read.parquet(os.path.join(d, "loan_applications.parquet")).collect()]
    rows = [r.asDict() for r in fv if all(r[c] is not None for c in CATS) and all(pure.finite(r[n]) for n in NUMS) and r["label"] in (0, 1)]
    cats = []
    for c in CATS:
        cnt = Counter(r[c] for r in rows)
        cats.append({"name": c, "labels": [v for v, _ in sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))]})
    nums = [{"name": n, "mean": float(np.mean([r[n] for r in rows])), "std": float(np.std([r[n] for r in rows], ddof=1))} for n in NUMS]
    x = np.array([pure.encode(r, cats, nums) for r in rows])
    y = np.array([r["label"] for r in rows], dtype=float)
    theta = np.array([out[-1]["weight"]] + [out[i]["weight"] for i in range(x.shape[1])])
    xx = np.hstack([np.ones((len(y), 1)), x])

    def obj(t):
        m = xx @ t
        return np.mean(np.logaddexp(0, m) - y * m) + 0.00005 * t[1:] @ t[1:]

    grad = xx.T @ (1 / (1 + np.exp(-(xx @ theta))) - y) / len(y)
    grad[1:] += 0.0001 * theta[1:]
    assert np.abs(grad).max() < 1e-7
    assert abs(out[0]["objective"] - obj(theta)) < 1e-9
    assert abs(out[0]["train_accuracy"] - np.mean(((xx @ theta) > 0) == y)) < 1e-12


def test_embeddings(spark, data_root):
    d = os.path.join(data_root, "odd")
    emb = spark.read.parquet(os.path.join(d, "embeddings.parquet")).collect()
    keep = [r for r in emb if r["label"] is not None and r["embedding"] is not None and len(r["embedding"]) == 64
            and all(v is not None and math.isfinite(v) for v in r["embedding"])]
    x = np.array([list(map(float, r["embedding"])) for r in keep])
    y = np.array([1.0 if r["label"] == 0 else 0.0 for r in keep])
    w, c = np.zeros(64), 0.0
    for _ in range(50):
        res = 1 / (1 + np.exp(-(x @ w + c))) - y
        w, c = w - (x.T @ res / len(y) + 1e-4 * w), c - res.mean()
    got = {r["slot"]: r for r in training.embeddings_one_vs_rest(spark, d).collect()}
    assert got[0]["rows"] == len(keep)
    assert np.allclose([got[i]["weight"] for i in range(64)], w, atol=1e-9) and abs(got[-1]["weight"] - c) < 1e-9
    assert abs(got[0]["accuracy"] - np.mean(((x @ w + c) > 0) == y)) < 1e-12


def test_stream_scoring_and_monitor(spark, odd):
    d, _, snaps = odd
    p = pure.restore_point(snaps, pure.default_run(snaps))
    msgs = [r.asDict() for r in spark.read.parquet(os.path.join(d, "app_messages.parquet")).collect()]
    d0 = min(m["timestamp"].astimezone(dt.timezone.utc).date() for m in msgs)
    want, mon = {}, defaultdict(list)
    for m in msgs:
        rec = pure.decode(bytes(m["value"]) if m["value"] is not None else None)
        x = pure.encode(rec, p["categories"], p["numerics"])
        if x is None:
            continue
        margin = float(np.dot(p["weights"], x) + p["intercept"])
        want[(m["partition"], m["offset"])] = round(margin, 9)
        if rec["label"] in (0, 1):
            mon[(m["timestamp"].astimezone(dt.timezone.utc).date() - d0).days].append((1 if margin > 0 else 0, rec["label"]))
    got = {(r["partition"], r["offset"]): round(r["margin"], 9) for r in streams.stream_scoring(spark, d).collect()}
    assert got == want
    m = {r["batch_id"]: r for r in streams.stream_accuracy_monitor(spark, d).collect()}
    assert set(m) == set(mon)
    for b, pairs in mon.items():
        assert m[b]["rows"] == len(pairs)
        assert abs(m[b]["accuracy"] - np.mean([a == b_ for a, b_ in pairs])) < 1e-12


def test_slices_and_publish(spark, odd):
    d, recs, _ = odd
    msgs = [r.asDict() for r in spark.read.parquet(os.path.join(d, "app_messages.parquet")).collect()]
    ranges = {0: ("earliest", msgs[0]["offset"] + 50), 2: (0, "latest")}
    got = sorted((r["partition"], r["offset"]) for r in topic.offset_range_read(spark, d, ranges).collect())
    want = sorted((m["partition"], m["offset"]) for m in msgs
                  if (m["partition"] == 0 and m["offset"] < msgs[0]["offset"] + 50) or m["partition"] == 2)
    assert got == want
    t = min(m["timestamp"] for m in msgs) + dt.timedelta(days=10)
    starts = {}
    for m in msgs:
        if m["timestamp"] >= t:
            starts[m["partition"]] = min(starts.get(m["partition"], m["offset"]), m["offset"])
    got = sorted((r["partition"], r["offset"]) for r in topic.timestamp_replay(spark, d, t).collect())
    assert got == sorted((m["partition"], m["offset"]) for m in msgs if m["partition"] in starts and m["offset"] >= starts[m["partition"]])
    pub = archive.application_publish(spark, d)
    back = pub.select("key", decode_json(pub["value"].cast("string")).alias("r")).select("key", "r.*").collect()
    norm = lambda v: "nan" if isinstance(v, float) and math.isnan(v) else v
    fields = ["timestamp", "application_id", *NUMS, *CATS, "label"]
    assert Counter(tuple(norm(r[f]) for f in fields) for r in back) == Counter(tuple(norm(r[f]) for f in fields) for r in recs)
    assert all((r["key"] is None) == (r["application_id"] in (None, "")) for r in back)


def test_version_disagreement(spark, odd):
    d, recs, snaps = odd
    qid = pure.default_run(snaps)
    latest = {}
    for s in snaps:
        if s["query_id"] == qid and s["complete"] and s["weights"] is not None:
            if s["batch_id"] not in latest or s["written_at"] > latest[s["batch_id"]]["written_at"]:
                latest[s["batch_id"]] = s
    vs = sorted(latest.values(), key=lambda s: (s["model_id"], s["batch_id"]))
    got = {r["model_id"]: r for r in models.version_disagreement(spark, d).collect()}
    assert len(got) == len(vs) - 1
    for a, b in zip(vs, vs[1:]):
        n = ch = 0
        for r in recs:
            xa, xb = pure.encode(r, a["categories"], a["numerics"]), pure.encode(r, b["categories"], b["numerics"])
            if xa is None or xb is None:
                continue
            n += 1
            # a stored NULL intercept counts as 0
            ch += (np.dot(a["weights"], xa) + (a["intercept"] or 0.0) > 0) != (np.dot(b["weights"], xb) + (b["intercept"] or 0.0) > 0)
        assert (got[a["model_id"]]["next_model_id"], got[a["model_id"]]["compared"], got[a["model_id"]]["changed"]) == (b["model_id"], n, ch)


def test_heavy_keys_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    keys = [bytes(r["key"]) for r in spark.read.parquet(os.path.join(d, "app_messages.parquet")).select("key").collect() if r["key"] is not None]
    counts, n, s = Counter(keys), len(keys), 0.001
    got = {bytes(r["key"]): r["approx_messages"] for r in topic.approx_heavy_keys(spark, d).collect()}
    for k, c in counts.items():
        if c > 2 * s * n:
            assert k in got
        if c < s * n:
            assert k not in got
    for k, a in got.items():
        assert abs(a - counts[k]) <= s * n


def test_slot_map_rows(spark, odd):
    d, _, snaps = odd
    want = set()
    for s in snaps:
        if not (s["complete"] and s["weights"] is not None):
            continue
        slots = [(c["name"], lab) for c in (s["categories"] or []) for lab in (c["labels"] or [])[:-1]]
        slots += [(n["name"], None) for n in (s["numerics"] or [])]
        ok = len(s["weights"]) == len(slots)
        for i, (col, cat) in enumerate(slots):
            w = s["weights"][i] if i < len(s["weights"]) else None
            want.add((s["query_id"], s["batch_id"], s["written_at"], i, col, cat, None if w is None else round(w, 12), ok))
    got = {
        (r["query_id"], r["batch_id"], r["written_at"], r["slot"], r["column_name"], r["category"],
         None if r["weight"] is None else round(r["weight"], 12), r["width_ok"])
        for r in models.snapshot_slot_map(spark, d).collect()
    }
    assert got == want


def test_refit_per_batch_against_numpy(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    msgs = [r.asDict() for r in spark.read.parquet(os.path.join(d, "app_messages.parquet")).collect()]
    for m in msgs:
        m["rec"] = pure.decode(bytes(m["value"]) if m["value"] is not None else None)
        m["day"] = m["timestamp"].astimezone(dt.timezone.utc).date()
    d0 = min(m["day"] for m in msgs)
    batches = defaultdict(list)
    for m in msgs:
        batches[(m["day"] - d0).days].append(m["rec"])
    want, w, c, width, mid = {}, None, 0.0, None, 0
    for b in sorted(batches):
        rows = [r for r in batches[b] if all(r[x] is not None for x in CATS) and all(pure.finite(r[n]) for n in NUMS) and r["label"] in (0, 1)]
        if not rows:
            continue
        cats = [{"name": x, "labels": [v for v, _ in sorted(Counter(r[x] for r in rows).items(), key=lambda kv: (-kv[1], kv[0]))]} for x in CATS]
        vals = {n: [r[n] for r in rows] for n in NUMS}
        nums = [{"name": n, "mean": float(np.mean(vals[n])), "std": float(np.std(vals[n], ddof=1)) if len(rows) > 1 else None} for n in NUMS]
        x = np.array([pure.encode(r, cats, nums) for r in rows])
        if width is not None and x.shape[1] != width:
            break
        y = np.array([r["label"] for r in rows], dtype=float)
        w = np.zeros(x.shape[1]) if w is None else w
        for _ in range(5):
            res = 1 / (1 + np.exp(-(x @ w + c))) - y
            w, c = w - (x.T @ res / len(y) + 1e-4 * w), c - res.mean()
        mid += 1
        width = x.shape[1]
        want[b] = (mid, len(batches[b]), len(batches[b]) - len(rows), float(np.mean(((x @ w + c) > 0) == y)), width)
    got = {r["batch_id"]: (r["model_id"], r["n_rows"], r["n_dropped"], r["accuracy"], r["width"]) for r in streams.refit_per_batch_training(spark, d).collect()}
    assert set(got) == set(want)
    for b in want:
        assert got[b][:3] == want[b][:3] and got[b][4] == want[b][4] and abs(got[b][3] - want[b][3]) < 1e-12
