"""Routing, drift, explanations and out-of-sample backtests against plain-Python computations on small tables."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from lendflow.plans import features, models, streams, training
from tests import pure

CATEGORIES = {
    "person_home_ownership": ["RENT", "OWN", "MORTGAGE", "OTHER"],
    "loan_intent": ["PERSONAL", "EDUCATION", "MEDICAL", "VENTURE", "HOMEIMPROVEMENT", "DEBTCONSOLIDATION"],
    "previous_loan_defaults_on_file": ["Yes", "No"],
}
NUMERICS = ["person_income", "loan_amnt", "loan_int_rate", "loan_percent_income"]


def _fits(r):
    return all(r[c] is not None for c in CATEGORIES) and all(pure.finite(r[c]) for c in NUMERICS) and r["label"] in (0, 1)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    read = lambda name: [r.asDict() for r in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()]
    return folder, read("loan_applications"), read("app_messages")


def test_every_message_is_routed_once(spark, tables):
    folder, _, messages = tables
    expected = Counter()
    for m in messages:
        r = pure.decode(m["value"])
        if all(v is None for v in r.values()):
            reason = "no_record"
        elif any(r[c] not in known for c, known in CATEGORIES.items()):
            reason = "bad_category"
        elif not all(pure.finite(r[c]) for c in NUMERICS):
            reason = "bad_number"
        else:
            reason = None if r["label"] in (0, 1) else "bad_label"
        key = m["key"] if reason else (r["application_id"] or "").encode() or None
        expected[m["partition"], m["offset"], "dead-letter" if reason else "clean", key and bytes(key), m["value"] and bytes(m["value"]), reason] += 1
    got = streams.dead_letter_routing(spark, folder).collect()
    assert Counter((r["partition"], r["offset"], r["topic"], r["key"] and bytes(r["key"]), r["value"] and bytes(r["value"]), r["reason"]) for r in got) == expected


def test_stability_index(spark, tables):
    folder, records, messages = tables
    fitting, days = [r for r in records if _fits(r)], defaultdict(list)
    for m in messages:
        r = pure.decode(m["value"])
        if (at := pure.event_time(r["timestamp"])) is not None:
            for c in NUMERICS:
                if pure.finite(r[c]):
                    days[at.date(), c].append(r[c])
    expected = {}
    for (day, c), values in days.items():
        known = sorted(r[c] for r in fitting)
        edges = sorted({known[-(-k * len(known) // 10) - 1] for k in range(1, 10)})
        share = lambda xs: [max(sum(sum(x > e for e in edges) == b for x in xs) / len(xs), 1e-4) for b in range(len(edges) + 1)]
        expected[day, c] = (len(values), sum((a - e) * math.log(a / e) for a, e in zip(share(values), share(known))))
    got = {(r["day"], r["column_name"]): (r["rows"], r["psi"]) for r in features.drift_psi_by_day(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == (n, pytest.approx(psi, abs=1e-9)) for k, (n, psi) in expected.items())


def test_effects_add_up_to_the_margin(spark, tables):
    folder, _, _ = tables
    rows = models.score_explanations(spark, folder).collect()
    scored = Counter((r["application_id"], round(r["margin"], 9)) for r in models.snapshot_scoring(spark, folder).collect())
    assert Counter((r["application_id"], round(r["margin"], 9)) for r in rows) == scored
    mean = sum(r["margin"] for r in rows) / len(rows)
    effects = [f"{c}_effect" for c in [*CATEGORIES, *NUMERICS]]
    for r in rows:
        assert r["margin"] == pytest.approx(mean + sum(r[e] for e in effects), abs=1e-8)
        assert r[f"{r['main_reason']}_effect"] >= max(r[e] for e in effects) - 1e-9
    assert all(abs(sum(r[e] for r in rows) / len(rows)) < 1e-8 for e in effects)


def test_versions_are_scored_on_later_days_only(spark, tmp_path):
    # Made-up applications: defaults follow the income, more clearly each day.
    rows = [
        (str(dt.datetime(2026, 1, 5 + day, 12)), f"{day}-{k}", 20000 + 500 * k, "RENT" if k % 2 else "OWN", 1000 + k, "MEDICAL" if k % 3 else "VENTURE", 12.5, 0.1 + k / 100, "Yes" if k % 5 else "No", int(k < 20 + day))
        for day in range(4) for k in range(40)
    ]
    kind = "timestamp string, application_id string, person_income int, person_home_ownership string, loan_amnt int, loan_intent string, loan_int_rate double, loan_percent_income double, previous_loan_defaults_on_file string, label int"
    table = lambda name, data: spark.createDataFrame(data, kind).write.parquet(f"{tmp_path}/{name}/loan_applications.parquet")
    table("whole", rows)
    table("turned", [r if not r[1].startswith("3") else (*r[:-1], 1 - r[-1]) for r in rows])
    read = lambda name: {(r["batch_id"], r["holdout_batch_id"]): r for r in training.holdout_backtest(spark, f"{tmp_path}/{name}").collect()}
    whole, turned = read("whole"), read("turned")
    assert whole.keys() == {(a, b) for a in range(4) for b in range(a + 1, 4)}
    assert all(r["rows"] == 40 and math.isfinite(r["log_loss"]) for r in whole.values())
    for (a, b), r in whole.items():  # the last day's labels change no version, so accuracy on it turns round
        assert turned[a, b]["accuracy"] == pytest.approx(1 - r["accuracy"] if b == 3 else r["accuracy"])
