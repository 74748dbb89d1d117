"""A default classifier that learns how columns work together: a forest of decision trees.

The linear model adds up one effect per column. A tree can hold that a high rate matters only for renters, say. Categories
become one indicator each, and one more for all values unseen in training. Spark grows all trees level by level from
histograms that the executors add up, so no task holds more than its own rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_forest(rows: DataFrame, categorical: list[str], numeric: list[str], label: str, trees: int = 40, depth: int = 9) -> PipelineModel:
    """Trees fitted on rows with 0/1 labels (both must occur), all categories present and finite numerics."""
    names = lambda kind: [f"{kind}_{c}" for c in categorical]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=names("index"), handleInvalid="keep"),
        OneHotEncoder(inputCols=names("index"), outputCols=names("is"), dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=[*names("is"), *numeric], outputCol="slots"),
        RandomForestClassifier(
            featuresCol="slots", labelCol=label, numTrees=trees, maxDepth=depth, minInstancesPerNode=5,
            featureSubsetStrategy="0.7", maxBins=64, seed=1, cacheNodeIds=False, maxMemoryInMB=512,
        ),
    ]
    return Pipeline(stages=stages).fit(rows.select(*categorical, *numeric, F.col(label).cast("double").alias(label)))


def default_probability(rows: DataFrame, model: PipelineModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and each row's probability of label 1."""
    return model.transform(rows).select(*keep, vector_to_array("probability")[1].alias("probability"))
