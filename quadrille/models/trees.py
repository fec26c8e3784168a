"""Build tree estimators with the settings shared by the delay models, and read tree rules as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from quadrille.models.training import SEED

MAX_DEPTH = 5
MAX_BINS = 350


def build_decision_tree(max_depth: int = MAX_DEPTH) -> DecisionTreeClassifier:
    """Build an unweighted decision tree classifier with finely binned features."""
    return DecisionTreeClassifier(maxDepth=max_depth, maxBins=MAX_BINS, seed=SEED)


def build_weighted_forest(
    n_trees: int = 50, seed: int = SEED
) -> RandomForestClassifier:
    """Build a random forest classifier that uses ``weight`` as the sample weight."""
    return RandomForestClassifier(
        numTrees=n_trees, maxDepth=MAX_DEPTH, weightCol="weight", seed=seed
    )


def build_weighted_gbt(n_trees: int = 50) -> GBTClassifier:
    """Build a gradient-boosted tree classifier that uses ``weight`` as the sample weight."""
    return GBTClassifier(
        maxIter=n_trees, maxDepth=MAX_DEPTH, weightCol="weight", seed=SEED
    )


def tree_rules(
    spark: SparkSession, model_path: str, input_cols: Sequence[str]
) -> DataFrame:
    """Read the node table of a saved tree trained on numeric ``input_cols``, returning one row per node.

    Starting at ``node`` 0, a record goes to ``then_node`` if its ``input`` is at most ``threshold``, and to
    ``else_node`` otherwise. These four columns are null for leaf nodes, which supply the ``prediction``.
    """
    nodes_df = spark.read.parquet(f"{model_path}/data")
    split_exprs = {
        "input": lit(list(input_cols))[col("split.featureIndex")],
        "threshold": col("split.leftCategoriesOrThreshold")[0],
        "then_node": col("leftChild"),
        "else_node": col("rightChild"),
    }
    split_cols = [
        when(col("leftChild") >= 0, expr).alias(name)
        for name, expr in split_exprs.items()
    ]
    return nodes_df.select(
        col("id").alias("node"), *split_cols, col("prediction").cast("int")
    )
