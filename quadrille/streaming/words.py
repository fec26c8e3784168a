"""Streaming word counts over incoming n-gram files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quadrille.operators.cooccurrence import explode_words
from quadrille.sources.ngrams import parse_valid_ngrams
from quadrille.sources.outputs import Outputs
from quadrille.sources.tables import stream_table, stream_text
from quadrille.streaming.runner import FILES_PER_BATCH, write_stream_to_table


def stream_word_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert each word's occurrence count and total n-gram count into ``word_counts``.

    Invalid lines are skipped and never fail the stream.
    """
    if ngram_files:
        lines = stream_text(spark, ngram_files, files_per_batch)
    else:
        lines = stream_table(spark, data_dir, "ngram_lines", files_per_batch)
    word_counts = (
        explode_words(parse_valid_ngrams(lines))
        .groupBy("word")
        .agg(count("*").alias("occurrences"), F.sum("ngram_count").alias("total"))
    )
    return write_stream_to_table(
        Outputs(spark, output_dir).growing_table("word_counts", ["word"]),
        word_counts,
        poll_seconds,
    )
