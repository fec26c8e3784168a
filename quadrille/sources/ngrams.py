"""Parse the n-gram text format: ``ngram TAB count TAB pages TAB books``, with no header or quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, get, size, split, when

COUNT_PATTERN = r"\A[0-9]{1,12}\z"
NGRAM_COLUMNS = ("ngram", "ngram_count", "pages_count", "books_count")
STATUS_OK = "ok"


def _parse_count(position: int) -> Column:
    field = get("_fields", position)
    return when(field.rlike(COUNT_PATTERN), field.try_cast("long"))


def parse_ngram_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``status`` and the typed :data:`NGRAM_COLUMNS`.

    The status is ``ok``, ``too_few_fields`` or ``bad_count``; parsed columns are null unless it is ``ok``.
    The last two counts are optional, and extra fields are ignored.
    """
    status = (
        when(size("_fields") < 2, "too_few_fields")
        .when(_parse_count(1).isNull(), "bad_count")
        .otherwise(STATUS_OK)
    )
    values = (get("_fields", 0), _parse_count(1), _parse_count(2), _parse_count(3))
    is_valid = col("status") == STATUS_OK
    return (
        lines.withColumn("_fields", split("line", "\t"))
        .withColumn("status", status)
        .withColumns(
            {name: when(is_valid, value) for name, value in zip(NGRAM_COLUMNS, values)}
        )
        .drop("_fields")
    )


def parse_valid_ngrams(lines: DataFrame) -> DataFrame:
    """Parse ``lines`` into n-gram records, dropping invalid lines. Also supports streaming DataFrames."""
    return (
        parse_ngram_lines(lines)
        .filter(col("status") == STATUS_OK)
        .select(*NGRAM_COLUMNS)
    )


def count_ngram_lines(lines: DataFrame) -> DataFrame:
    """Return one row with the total line count and the number of lines skipped as invalid."""
    is_invalid = col("status") != STATUS_OK
    return parse_ngram_lines(lines).agg(
        count("*").alias("n_lines"), count_if(is_invalid).alias("n_skipped")
    )
