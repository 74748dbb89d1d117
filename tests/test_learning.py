"""The distributed learner against a NumPy brute force."""

import numpy as np
import pytest

from lendflow.operators.linear import LinearModel, gradient_stats, newton_fit, train_batches, train_steps


def _data(spark, n=400, d=4, seed=7, batches=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    y = (x @ np.arange(1, d + 1) + rng.normal(size=n) > 0).astype(int)
    b = rng.integers(0, batches, size=n)
    rows = [(int(b[i]), int(y[i]), *map(float, x[i])) for i in range(n)]
    cols = "batch bigint, label int, " + ", ".join(f"s{i} double" for i in range(d))
    return spark.createDataFrame(rows, cols), x, y, b, [f"s{i}" for i in range(d)]


def _numpy_steps(x, y, w, b, steps, lr=1.0, alpha=1e-4):
    for _ in range(steps):
        r = 1 / (1 + np.exp(-(x @ w + b))) - y
        w, b = w - lr * (x.T @ r / len(y) + alpha * w), b - lr * r.mean()
    return w, b


def test_gradient_matches_numpy(spark):
    df, x, y, _, slots = _data(spark)
    m = LinearModel((0.1, -0.2, 0.3, 0.0), 0.05)
    st = gradient_stats(df, slots, "label", m)[None]
    r = 1 / (1 + np.exp(-(x @ np.array(m.weights) + m.intercept))) - y
    assert np.allclose(st.sum_rx, x.T @ r, atol=1e-9) and abs(st.sum_r - r.sum()) < 1e-9


def test_batches_match_numpy(spark):
    df, x, y, b, slots = _data(spark)
    counts = {k: int((b == k).sum()) for k in range(3)}
    outs = train_batches(df, "batch", slots, "label", LinearModel.zeros(4), [0, 1, 2], batch_rows=counts)
    w, c = np.zeros(4), 0.0
    for o, k in zip(outs, [0, 1, 2]):
        xb, yb = x[b == k], y[b == k]
        before = int((((xb @ w + c) > 0).astype(int) == yb).sum())
        w, c = _numpy_steps(xb, yb, w, c, 5)
        assert o.correct_before == before
        assert o.correct_after == int((((xb @ w + c) > 0).astype(int) == yb).sum())
        assert np.allclose(o.model.weights, w, atol=1e-10) and abs(o.model.intercept - c) < 1e-10
    assert [o.model_id for o in outs] == [1, 2, 3]


def test_partitioning_does_not_change_result(spark):
    df, *_, slots = _data(spark)
    a = train_steps(df.repartition(1), slots, "label", LinearModel.zeros(4), 5)[0]
    b = train_steps(df.repartition(7), slots, "label", LinearModel.zeros(4), 5)[0]
    assert np.allclose(a.weights, b.weights, atol=1e-12)


def test_newton_reaches_the_minimum(spark):
    df, x, y, _, slots = _data(spark)
    model, obj, acc, n = newton_fit(df, slots, "label")
    theta = np.array([model.intercept, *model.weights])
    xx = np.hstack([np.ones((len(y), 1)), x])

    def objective(t):
        m = xx @ t
        return np.mean(np.logaddexp(0, m) - y * m) + 0.00005 * t[1:] @ t[1:]

    assert abs(objective(theta) - obj) < 1e-9
    for _ in range(20):
        assert objective(theta) <= objective(theta + np.random.default_rng(1).normal(scale=1e-3, size=theta.size)) + 1e-12
    assert n == len(y)


def test_auc_with_ties(spark):
    from lendflow.operators.evaluation import auc_by

    rng = np.random.default_rng(11)
    rows = []
    for g in range(3):
        n = 400 if g == 0 else 30  # one heavy group
        for _ in range(n):
            rows.append((g, int(rng.integers(0, 2)), float(np.round(rng.normal(), 1))))  # rounding makes ties
    df = spark.createDataFrame(rows, "g int, label int, margin double")
    got = {r["g"]: r["auc"] for r in auc_by(df, ["g"]).collect()}
    for g in range(3):
        pos = [m for gg, y, m in rows if gg == g and y == 1]
        neg = [m for gg, y, m in rows if gg == g and y == 0]
        want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
        assert abs(got[g] - want) < 1e-12


@pytest.mark.parametrize("partitions", [4, 200])
def test_auc_of_many_distinct_scores_is_exact(spark, partitions):
    from lendflow.operators.evaluation import auc_by

    rng = np.random.default_rng(4)
    g, y = rng.integers(0, 3, 400_000), rng.integers(0, 2, 400_000)
    m = rng.normal(size=400_000) * 3 + y
    import pandas as pd

    df = spark.createDataFrame(pd.DataFrame({"g": g, "label": y, "margin": m}))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r["g"]: r["auc"] for r in auc_by(df, ["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for k in range(3):
        ranks = np.argsort(np.argsort(m[g == k])) + 1
        pos = y[g == k] == 1
        want = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
        assert abs(got[k] - want) < 1e-12
