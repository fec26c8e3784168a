"""Text serialization formats for stripes and word lists.

A stripe is one line, ``('term', {'word', 'other'})``; a word list is ``['word', 'other']``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    format_string,
    get,
    posexplode,
    size,
    sort_array,
    transform,
)

from quadrille.functions.literals import quoted, extract_string_literals


def format_stripe_lines(stripes: DataFrame) -> DataFrame:
    """Serialize each ``(term, stripe)`` row to a text ``line``."""
    words = array_join(transform("stripe", quoted), ", ")
    return stripes.select(
        format_string("(%s, {%s})", quoted(col("term")), words).alias("line")
    )


def parse_stripe_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``(term, line, stripe)``, with each stripe's words deduplicated and sorted."""
    return (
        lines.filter(col("line").startswith("("))
        .select("line", extract_string_literals("line").alias("strings"))
        .select(
            get("strings", 0).alias("term"),
            "line",
            sort_array(array_distinct(F.slice("strings", 2, size("strings")))).alias(
                "stripe"
            ),
        )
    )


def parse_word_list(lines: DataFrame) -> DataFrame:
    """Parse a single-line word list into ``(rank, word)`` rows, with ranks starting at 1."""
    entries = lines.select(
        posexplode(extract_string_literals("line")).alias("position", "word")
    )
    return entries.selectExpr("position + 1 AS rank", "word")
