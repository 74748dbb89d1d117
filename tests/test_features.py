"""Feature fitting and encoding, checked by hand and against Spark ML."""

import numpy as np
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from lendflow.operators.features import FittedFeatures, feature_array, fit_features, fit_moments, fit_vocabularies, scorable


def test_string_index_ties_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "c string")
    got = {r["value"]: (r["idx"], r["rows"]) for r in fit_vocabularies(df, ["c"]).collect()}
    assert got == {"c": (0, 2), "a": (1, 1), "b": (2, 1)}


def test_matches_spark_ml_string_indexer(spark):
    vals = ["x", "y", "y", "z", "z", "z", "Y", " y", "é"]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    ml = StringIndexer(inputCol="c", outputCol="i", stringOrderType="frequencyDesc").fit(df)
    ours = [r["value"] for r in sorted(fit_vocabularies(df, ["c"]).collect(), key=lambda r: r["idx"])]
    assert ours == list(ml.labels)


def test_one_hot_and_scaling(spark):
    f = FittedFeatures((("c", ("a", "b", "c")),), (("x", 2.0, 1.0),))
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "c string, x double")
    got = [r[0] for r in df.select(feature_array(f)).collect()]
    assert got == [[1.0, 0.0, -1.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]
    one = FittedFeatures((("c", ("a",)),), (("x", 5.0, None),))
    assert [r[0] for r in df.select(feature_array(one)).limit(1).collect()] == [[0.0]]


def test_moments_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {r["column_name"]: r for r in fit_moments(df, ["a", "b"]).collect()}
    assert got["a"]["mean"] == 2.0 and abs(got["a"]["std"] - 1.0) < 1e-12
    assert got["b"]["std"] == 0.0
    single = {r["column_name"]: r for r in fit_moments(df.limit(1), ["a"]).collect()}
    assert single["a"]["n"] == 1 and single["a"]["std"] is None


def test_matches_spark_ml_standard_scaler(spark):
    rng = np.random.default_rng(3)
    df = spark.createDataFrame([(float(v),) for v in rng.normal(10, 3, 200)], "x double")
    f = fit_features(df.withColumn("c", F.lit("k")), ["c"], ["x"])
    ours = [r[0][0] for r in df.withColumn("c", F.lit("k")).select(feature_array(f)).collect()]
    vec = VectorAssembler(inputCols=["x"], outputCol="v").transform(df)
    ml = StandardScaler(inputCol="v", outputCol="s", withMean=True, withStd=True).fit(vec).transform(vec)
    theirs = [r["s"][0] for r in ml.collect()]
    assert np.allclose(ours, theirs, atol=1e-12)


def test_scorable_is_exact(spark):
    f = FittedFeatures((("c", ("RENT", "OWN")),), (("x", 0.0, 1.0),))
    df = spark.createDataFrame([("RENT", 1.0), ("rent", 1.0), (" RENT", 1.0), ("ОWN", 1.0), ("OWN", float("nan")), (None, 1.0)], "c string, x double")
    assert [r[0] for r in df.select(scorable(f)).collect()] == [True, False, False, False, False, False]


def test_feature_vectors_match_spark_ml_pipeline(spark, data_root):
    import os

    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder
    from pyspark.ml.functions import vector_to_array

    from lendflow.operators.features import fitting_sql
    from lendflow.plans.features import feature_vectors
    from lendflow.sources.archive import read_archive

    d = os.path.join(data_root, "sf0.01")
    cats = ["person_home_ownership", "loan_intent", "previous_loan_defaults_on_file"]
    nums = ["person_income", "loan_amnt", "loan_int_rate", "loan_percent_income"]
    rows = read_archive(spark, os.path.join(d, "loan_applications.parquet")).where(fitting_sql(cats, nums, "label"))
    stages = []
    for c in cats:
        stages += [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="skip"), OneHotEncoder(inputCol=f"{c}_i", outputCol=f"{c}_v")]
    for n in nums:
        stages += [VectorAssembler(inputCols=[n], outputCol=f"{n}_a"), StandardScaler(inputCol=f"{n}_a", outputCol=f"{n}_s", withMean=True, withStd=True)]
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in cats] + [f"{n}_s" for n in nums], outputCol="v"))
    ml = Pipeline(stages=stages).fit(rows).transform(rows).select("application_id", "label", vector_to_array("v").alias("f"))
    want = sorted((r["application_id"] or "", r["label"], tuple(round(x, 9) for x in r["f"])) for r in ml.collect())
    got = sorted((r["application_id"] or "", r["label"], tuple(round(x, 9) for x in r["features"])) for r in feature_vectors(spark, d).collect())
    assert got == want
