"""Promotion, challenger, mergeable fits, single-pass and keyed learning against NumPy and plain Python."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lendflow.loans import CATEGORICAL, LABEL, NUMERIC
from lendflow.operators import keyed
from lendflow.operators.daily_fit import DailyStatistics
from lendflow.operators.features import fit_features
from lendflow.operators.forest import default_probability
from lendflow.operators.keyed import KeyedModel, fit_keyed
from lendflow.operators.linear import LinearModel, newton_fit
from lendflow.operators.single_pass import single_pass_fit
from lendflow.plans import promotion
from lendflow.session import new_run_dir
from lendflow.sources.store import ModelStore, Snapshot

COLUMNS = "application_id string, event_timestamp timestamp, person_home_ownership string, loan_intent string, previous_loan_defaults_on_file string, person_income int, loan_amnt int, loan_int_rate double, loan_percent_income double, label int"


@pytest.fixture(scope="module")
def records(spark):
    """Made-up applications over twelve days. Defaults depend on the rate for renters and on the income for others."""
    rng = np.random.default_rng(3)
    rows = []
    for k in range(1500):
        day = dt.datetime(2026, 1, 1 + k % 12, 12)
        home, intent, prior = rng.choice(["RENT", "OWN"]), rng.choice(["MEDICAL", "VENTURE", "PERSONAL"]), rng.choice(["Yes", "No"])
        income, amount, rate = int(rng.integers(12000, 72000)), int(rng.integers(1000, 35000)), float(rng.integers(100, 200)) / 10
        label = int(rate > 15 if home == "RENT" else income < 40000)
        rows.append((str(k), day, str(home), str(intent), str(prior), income, amount, rate, round(amount / income, 2), label))
    odd = [("a", None, "RENT", "MEDICAL", "No", 1, 1, 1.0, 1.0, 1), ("b", rows[0][1], None, "MEDICAL", "No", 1, 1, 1.0, 1.0, 1)]
    odd += [("c", rows[0][1], "OWN", "MEDICAL", "No", 1, 1, math.nan, 1.0, 1), ("d", rows[11][1], "SHIP", "VENTURE", "No", 30000, 9000, 12.0, 0.3, 0), rows[3], rows[11]]
    return spark.createDataFrame(rows + odd, COLUMNS).repartition(4).cache()


def test_the_better_model_is_put_in_service(spark, records):
    store = ModelStore(spark, f"{new_run_dir(spark, 'promotion-test')}/store")
    assert promotion.retrain(store, records.limit(0), None).count() == 0 and store.in_service() is None
    first = promotion.retrain(store, records, None).collect()
    assert [(r["model"], r["promoted"]) for r in first] == [("new", True)]
    served = store.in_service()
    assert served.model_id == 1

    again = {r["model"]: r for r in promotion.retrain(store, records, served).collect()}  # equal models: the current one stays
    assert again["current"]["promoted"] and not again["new"]["promoted"] and store.snapshots().count() == 1
    assert again["new"]["log_loss"] == pytest.approx(first[0]["log_loss"], abs=1e-12)

    poor = Snapshot("x", 0, 1, LinearModel.zeros(served.features.width), served.features)
    last = {r["model"]: r for r in promotion.retrain(store, records, poor).collect()}
    assert last["new"]["promoted"] and last["current"]["log_loss"] == pytest.approx(math.log(2)) and store.in_service().model_id == 2

    older, newest = promotion.split_by_day(records)
    known = {c: set(labels) for c, labels in served.features.categories}
    shared = [r for r in newest.collect() if all(r[c] in known[c] for c in known)]
    assert last["new"]["rows"] == last["current"]["rows"] == len(shared)
    assert older.agg(F.max("event_timestamp")).first()[0] < newest.agg(F.min("event_timestamp")).first()[0]
    assert newest.select(F.to_date("event_timestamp")).distinct().count() == 7


def test_the_challenger_learns_interactions_and_can_be_loaded(spark, records, monkeypatch):
    monkeypatch.setattr(promotion, "archive", lambda spark, _: records)
    run = new_run_dir(spark, "challenger-test")
    found = promotion.challenger_model(spark, "", run).collect()
    _, newest = promotion.split_by_day(records)
    assert len(found) == newest.count()
    assert np.mean([(r["probability"] > 0.5) == (r["label"] == 1) for r in found]) > 0.93
    assert all(0 <= r["probability"] <= 1 for r in found)
    # other labels on the test days change nothing, and the saved model gives the same answers
    loaded = default_probability(newest.withColumn(LABEL, 1 - F.col(LABEL)), PipelineModel.load(f"{run}/challenger"), ["application_id"])
    assert Counter(map(tuple, loaded.collect())) == Counter((r["application_id"], r["probability"]) for r in found)
    monkeypatch.setattr(promotion, "archive", lambda spark, _: records.where("label = 1"))
    assert {r["probability"] for r in promotion.challenger_model(spark, "").collect()} == {1.0}


def test_fits_merge_and_late_rows_change_later_days_only(spark, records):
    rows = records.where("event_timestamp IS NOT NULL AND person_home_ownership IS NOT NULL AND NOT isnan(loan_int_rate)")
    rows = rows.withColumn("day", F.dayofmonth("event_timestamp")).withColumn("fixed", F.lit(0.1))
    numeric = [*NUMERIC, "fixed"]
    late = (F.col("day") == 5) & (F.col("person_income") < 30000)
    key = lambda r: (r["day"], r["column_name"])
    run = new_run_dir(spark, "fit-test")
    parts, whole = DailyStatistics(spark, f"{run}/parts"), DailyStatistics(spark, f"{run}/whole")
    assert parts.fits().count() == 0
    for k, portion in enumerate([(F.col("day") > 6), (F.col("day") <= 6) & ~late]):
        for _ in range(2):  # a portion that is added twice counts once
            parts.add(rows.where(portion), "day", CATEGORICAL, numeric, str(k))
    before = {key(r): r for r in parts.fits().collect()}
    parts.add(rows.where(late), "day", CATEGORICAL, numeric, "late")
    whole.add(rows, "day", CATEGORICAL, numeric, "all")
    after, at_once = ({key(r): r for r in s.fits().collect()} for s in (parts, whole))
    assert set(after) == set(at_once) and len(after) == 12 * 8
    for k, r in after.items():
        w = at_once[k]
        assert (r["rows"], r["vocabulary"]) == (w["rows"], w["vocabulary"])
        assert r["vocabulary"] or r["mean"] == pytest.approx(w["mean"], rel=1e-12) and r["std"] == pytest.approx(w["std"], rel=1e-9)
        assert k[1] != "fixed" or (r["mean"], r["std"]) == (0.1, 0.0)
        assert (r == before[k]) == (k[0] < 5)
    full, merged = fit_features(rows, CATEGORICAL, NUMERIC), parts.latest(CATEGORICAL, NUMERIC)
    assert merged.categories == full.categories
    assert np.allclose([n[1:] for n in merged.numerics], [n[1:] for n in full.numerics], rtol=1e-9)


@pytest.mark.parametrize("partitions", [1, 6])
def test_a_single_pass_comes_near_the_minimum(spark, partitions):
    rng = np.random.default_rng(partitions)
    x = rng.normal(size=(3000, 3))
    y = (rng.random(3000) < 1 / (1 + np.exp(-(x @ [1.5, -2.0, 0.0] + 0.5)))).astype(int)
    rows = spark.createDataFrame([(int(b), *map(float, a)) for a, b in zip(x, y)], "label int, a double, b double, c double").repartition(partitions)
    model, n = single_pass_fit(rows, ["a", "b", "c"], "label")
    _, minimum, _, _ = newton_fit(rows, ["a", "b", "c"], "label")
    m = x @ np.array(model.weights) + model.intercept
    assert n == 3000 and np.mean(np.logaddexp(0, m) - y * m) + 5e-5 * np.dot(model.weights, model.weights) < minimum + 0.002
    assert single_pass_fit(rows.limit(0), ["a", "b", "c"], "label") == (LinearModel.zeros(3), 0)


def test_keyed_weights_reach_the_dense_minimum(spark):
    rng = np.random.default_rng(5)
    a = np.where(rng.random(1200) < 0.4, 0, rng.integers(0, 60, 1200))  # one key holds two fifths of the rows
    b, x = rng.integers(0, 7, 1200), rng.normal(size=1200) * 5 + 100
    y = (rng.random(1200) < 1 / (1 + np.exp(-(0.8 * (a % 3) - 1 + 0.1 * (x - 100))))).astype(int)
    rows = spark.createDataFrame([(int(i), int(j), float(k), int(z)) for i, j, k, z in zip(a, b, x, y)], "a int, b int, x double, y int")
    model = fit_keyed(rows, ["a", "b"], ["x"], "y")
    columns, slots = [((x - x.mean()) / x.std(ddof=1))[:, None]], {}
    for name, values in (("a", a), ("b", b)):
        order = sorted(Counter(map(str, values)).items(), key=lambda v: (-v[1], v[0]))
        slots[name] = order[-1][0]
        columns.append(np.array([[str(v) == k for k, _ in order[:-1]] for v in values], float))
    dense = np.hstack(columns)
    names = [f"s{i}" for i in range(dense.shape[1])]
    _, minimum, _, _ = newton_fit(spark.createDataFrame([(int(t), *map(float, r)) for t, r in zip(y, dense)], "y int, " + ", ".join(f"{n} double" for n in names)), names, "y")
    assert minimum - 1e-9 <= model.objective < minimum + 1e-6
    found = {(r["column_name"], r["value"]): r for r in model.table().collect()}
    assert len(found) == len(set(a)) + len(set(b)) + 2 and all(found[c, v]["weight"] == 0 for c, v in slots.items())
    assert found["a", "0"]["rows"] == int((a == 0).sum()) and found["intercept", None]["rows"] == 1200

    path = new_run_dir(spark, "keyed-test") + "/model"
    model.save(path)
    later = spark.createDataFrame([(0, 1, 101.0), (999, 1, 101.0), (None, 1, 101.0)], "a int, b int, x double")
    scored = KeyedModel.load(spark, path).score(later).collect()
    weight = lambda c, v=None: found[c, v]["weight"]
    want = weight("intercept") + weight("x") * (101 - x.mean()) / x.std(ddof=1) + weight("a", "0") + weight("b", "1")
    assert [r["a"] for r in scored] == [0] and scored[0]["probability"] == pytest.approx(1 / (1 + math.exp(-want)))
    assert fit_keyed(rows.where("y = 1"), ["a", "b"], ["x"], "y") is None


def test_keyed_steps_deal_rows_once_for_each_column(spark, monkeypatch):
    """With weights too many to broadcast, the sums of a step need no dealing of their own."""
    rows = spark.createDataFrame([(i % 9, i % 7, float(i % 5), i * i % 11 % 2) for i in range(400)], "a int, b int, x double, y int")
    dealt, stored, limit = [], keyed.stored, spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def counted(data, name):
        if name == "keyed-sums":
            dealt.append(data._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return stored(data, name)

    monkeypatch.setattr(keyed, "stored", counted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fit_keyed(rows, ["a", "b"], ["x"], "y")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(dealt) > 2 and max(dealt) == 4  # rows and weights, for two columns


def test_withdrawn_batches_do_not_count(spark):
    store = ModelStore(spark, new_run_dir(spark, "cuts-test"))
    for b in range(5):
        store.write_metrics("run", b, b + 1, 0.5, 10, 0)
    store.write_progress("run", 100, 7)
    left = lambda: sorted(r["batch_id"] for r in store.current(store.metrics(), "run").collect())
    assert left() == [0, 1, 2, 3, 4]
    store.write_progress("run", 100, 8, from_batch=2)
    store.write_metrics("run", 2, 3, 0.5, 11, 0)
    assert left() == [0, 1, 2]
    store.write_progress("run", 100, 9, from_batch=4)
    assert left() == [0, 1, 2]  # the earlier cut still holds for batch 3
    store.write_progress("run", 99, 10, from_batch=0)
    assert left() == [] and store.progress("run")["epoch"] == 10
