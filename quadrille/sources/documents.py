"""Parse the document text format, ``name TAB text``. A document may span multiple lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, get, split


def parse_document_lines(lines: DataFrame) -> DataFrame:
    """Split each line on its first tab into ``(doc, text)``, skipping lines without a tab."""
    parts = split("line", "\t", 2)
    return lines.filter(col("line").contains("\t")).select(
        get(parts, 0).alias("doc"), get(parts, 1).alias("text")
    )


def document_line_counts(lines: DataFrame) -> DataFrame:
    """Return one row with the total line count and the number of lines skipped for having no tab."""
    return lines.agg(
        count("*").alias("n_lines"),
        count_if(~col("line").contains("\t")).alias("n_skipped"),
    )
