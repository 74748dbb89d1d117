"""Derived applications and yearly training reproduce the documented fixture values."""

import os

import pytest
from pyspark.sql import functions as F

from lendflow.plans import training

SUMS = {
    "sf0.001": (1500, 799, 653, 84865, 61712605, 27449865),
    "sf0.01": (15000, 7795, 6521, 842415, 622298278, 271848747),
}
ACCURACY = {
    "sf0.001": [0.7359, 0.8210, 0.8265, 0.8252, 0.8390, 0.8710, 0.7951],
    "sf0.01": [0.7528, 0.7915, 0.8166, 0.8171, 0.8456, 0.8090, 0.8287],
}


@pytest.mark.parametrize("scale", sorted(SUMS))
def test_derived_application_checksums(spark, data_root, scale):
    apps = training.synthetic_applications(spark, os.path.join(data_root, scale))
    r = apps.agg(
        F.count(F.lit(1)), F.sum("label"), F.sum((F.col("score") > 60).cast("int")), F.sum("score"),
        F.sum("person_income"), F.sum("loan_amnt"),
    ).first()
    assert tuple(r) == SUMS[scale]


@pytest.mark.parametrize("scale", sorted(ACCURACY))
def test_yearly_training_accuracy(spark, data_root, scale):
    out = training.orders_yearly_training(spark, os.path.join(data_root, scale)).orderBy("batch_id").collect()
    assert [r["model_id"] for r in out] == list(range(1, 8))
    assert [round(r["accuracy"], 4) for r in out] == ACCURACY[scale]
