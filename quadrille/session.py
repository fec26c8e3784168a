"""Build a Spark session with the configuration the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from quadrille.runtime import is_local_mode

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "quadrille",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_if_unset(spark, get_local_mode_conf(spark))
    return spark


def get_local_mode_conf(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings: one shuffle partition per core, as the default of 200 is mostly overhead."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return {"spark.sql.shuffle.partitions": num_cores} if is_local_mode(spark) else {}


def set_if_unset(spark: SparkSession, conf: Mapping[str, str]) -> list[str]:
    """Apply the config entries that are not already set on the session, and return their keys."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    return unset_keys


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up shuffle files when each query ends instead of at garbage collection."""
    applied_keys = set_if_unset(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
