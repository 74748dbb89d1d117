"""Scorecard, labelling rule, hashing and ratio rounding."""

import hashlib

from pyspark.sql import functions as F

from lendflow.functions.scoring import exact_ratio_cents, income_ratio, md5_bucket, rule_score, rules_fired, threshold_label


def _score(row):
    prior, ratio, rate, income, home, intent = row
    pts = 0
    pts += 50 if prior == "Yes" else 0
    pts += 25 if ratio is not None and ratio == ratio and ratio > 0.4 else 0
    pts += 15 if rate is not None and rate == rate and rate > 15 else 0
    pts += 20 if income is not None and income < 30000 else 0
    pts += 10 if home == "RENT" else 0
    pts += 5 if intent in ("PERSONAL", "MEDICAL") else 0
    return pts


def test_rule_score_brute_force(spark):
    cases = [
        ("Yes", 0.41, 15.1, 29999, "RENT", "MEDICAL"),
        ("No", 0.40, 15.0, 30000, "OWN", "VENTURE"),
        (None, float("nan"), float("nan"), None, None, None),
        ("yes", 2.0, 20.0, 12000, "rent", "PERSONAL"),
        ("Yes", None, 16.0, 0, " RENT", "personal"),
    ]
    df = spark.createDataFrame(cases, "previous_loan_defaults_on_file string, loan_percent_income double, loan_int_rate double, person_income int, person_home_ownership string, loan_intent string")
    got = df.select(rule_score().alias("s"), rules_fired().alias("n")).collect()
    assert [r["s"] for r in got] == [_score(c) for c in cases]
    assert got[0]["n"] == 6 and got[1]["n"] == 0 and got[2]["n"] == 0


def test_threshold_label_boundary(spark):
    df = spark.createDataFrame([(60, 99), (65, 99), (0, 14), (0, 15)], "score int, noise int")
    got = [r[0] for r in df.select(threshold_label(F.col("score"), F.col("noise"))).collect()]
    assert got == [0, 1, 1, 0]


def test_md5_bucket_matches_python(spark):
    keys = ["17", "0", "abc", "é"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(md5_bucket("noise", F.col("k"))).collect()]
    want = [int(hashlib.md5(f"noise:{k}".encode()).hexdigest()[:8], 16) for k in keys]
    assert got == want


def test_ratio_rounding(spark):
    df = spark.createDataFrame([(8100, 20000), (2500, 20000), (1, 0), (-8100, 20000)], "a int, i int")
    got = df.select(income_ratio(F.col("a"), F.col("i")).alias("r"), exact_ratio_cents(F.col("a"), F.col("i")).alias("e")).collect()
    assert [r["r"] for r in got[:3]] == [0.41, 0.13, None]
    assert [r["e"] for r in got] == [0.41, 0.13, None, -0.41]
