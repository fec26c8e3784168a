"""Training data is partitioned to limit how much the estimator caches per task."""

from quadrille.models import training


def test_wide_vectors_get_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(training, "MOST_CELLS_PER_TASK", 100_000)
    df = spark.range(1_000).selectExpr("id", "string(id % 500) AS category")
    encoded_df = (
        training.fit_feature_pipeline(df, [], ["category"])
        .transform(df)
        .select("id", "features")
    )
    with training.cached_for_training(encoded_df, "id", 1_000) as cached_df:
        assert cached_df.count() == 1_000 and cached_df.rdd.getNumPartitions() >= 5


def test_narrow_row_partitioning_accounts_for_forest_bootstrap_weights(spark):
    with training.cached_for_training(
        spark.range(1_000_000), "id", 1_000_000
    ) as cached_df:
        assert cached_df.rdd.getNumPartitions() == 4
