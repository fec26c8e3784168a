"""Parse sparse binary records (``label index:value ...``) and their feature name file (``index name ignored``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    when,
)

from quadrille.functions.text import NON_WHITESPACE, SPACE, split_on_whitespace

# An index has at most nine digits, excluding leading zeros, so it always fits in a 32-bit integer.
INDEX_DIGITS_PATTERN = "(?=[0-9])0*+[0-9]{0,9}+"
RECORD_PATTERN = rf"\A{SPACE}*+([01])(?:{SPACE}++{INDEX_DIGITS_PATTERN}:{NON_WHITESPACE}*+)*+{SPACE}*+\z"
INDEX_PATTERN = f"{SPACE}({INDEX_DIGITS_PATTERN}):"
DEFAULT_FEATURE_NAME = "unknown"


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(line_id, line)``, with IDs increasing by file name and line position."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("scan_order"),
        col("value").alias("line"),
    )
    sorted_df = lines.orderBy("file", "block_start", "scan_order")
    return sorted_df.select(monotonically_increasing_id().alias("line_id"), "line")


def parse_specimen_lines(lines: DataFrame, num_features: int) -> DataFrame:
    """Add ``label`` and ``features`` (sorted, distinct indexes). Both are null for malformed lines.

    Indexes are zero-based and must be less than ``num_features``. Any listed index is treated as 1
    regardless of its value, so Spark's ``libsvm`` data source is not suitable.
    """
    parsed_df = lines.withColumns(
        {
            "label": regexp_extract("line", RECORD_PATTERN, 1).try_cast("int"),
            "features": regexp_extract_all("line", lit(INDEX_PATTERN), 1).cast(
                "array<int>"
            ),
        }
    )
    in_range = coalesce(array_max("features") < num_features, lit(True))
    is_valid = col("label").isNotNull() & in_range
    features = sort_array(array_distinct("features"))
    return parsed_df.withColumns(
        {"label": when(is_valid, col("label")), "features": when(is_valid, features)}
    )


def parse_feature_names(name_lines: DataFrame, num_features: int) -> list[str]:
    """Return feature names in index order. If an index has several names, use the one that sorts first."""
    names_df = (
        name_lines.select(split_on_whitespace("line").alias("pieces"))
        .filter((size("pieces") == 3) & get("pieces", 0).rlike(r"\A[0-9]+\z"))
        .select(
            get("pieces", 0).try_cast("int").alias("feature"),
            get("pieces", 1).alias("name"),
        )
        .filter(col("feature") < num_features)
        .groupBy("feature")
        .agg(F.min("name"))
    )
    names_by_index = dict(names_df.collect())
    return [
        names_by_index.get(index, DEFAULT_FEATURE_NAME) for index in range(num_features)
    ]
