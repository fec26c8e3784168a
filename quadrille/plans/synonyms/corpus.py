"""Ingest an n-gram corpus and profile its word frequencies and neighbor counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, nullif

from quadrille.operators.cooccurrence import (
    build_cooccurrence_pairs,
    count_neighbors,
    build_phrase_contexts,
    exclude_words,
    explode_words,
    compute_word_totals,
)
from quadrille.operators.profiling import histogram
from quadrille.operators.ranking import top_and_bottom_n, sample_condition, top_n
from quadrille.operators.sketches import estimate_distinct_count, find_heavy_hitters
from quadrille.plans.synonyms.inputs import read_ngrams
from quadrille.runtime import checkpoint
from quadrille.sources.ngrams import NGRAM_COLUMNS, STATUS_OK, parse_ngram_lines
from quadrille.sources.outputs import Outputs
from quadrille.sources.tables import read_lines, read_table

SAMPLE_FRACTION = 0.01


def ngram_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse raw n-gram lines into a typed table and quarantine invalid lines.

    Saves ``ngrams`` and ``rejected_lines``, and returns every line with its status and parsed values.
    """
    parsed = parse_ngram_lines(read_lines(spark, data_dir, "ngram_lines", ngram_files))
    is_valid = col("status") == STATUS_OK
    Outputs(spark, output_dir).save_all(
        {
            "ngrams": parsed.filter(is_valid).select(*NGRAM_COLUMNS),
            "rejected_lines": parsed.filter(~is_valid).selectExpr(
                "file_name", "line", "status AS reason"
            ),
        }
    )
    return parsed


def ngram_word_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    list_length: int = 10,
) -> DataFrame:
    """List the most and least frequent words, weighted by n-gram count, along with the vocabulary size."""
    totals = compute_word_totals(read_ngrams(spark, data_dir, ngram_files))
    top_and_bottom_words = top_and_bottom_n(totals, col("total"), ["word"], list_length)
    return top_and_bottom_words.withColumn(
        "vocabulary_size", totals.agg(count("total")).scalar()
    )


def ngram_neighbor_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    list_length: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """List the words with the most and the fewest distinct neighbors.

    Also saves ``neighbor_sample``, the counts for a 1% random sample of the words, for plotting.
    """
    neighbor_counts = checkpoint(
        count_neighbors(
            build_phrase_contexts(read_ngrams(spark, data_dir, ngram_files))
        )
    )
    Outputs(spark, output_dir).save(
        "neighbor_sample",
        neighbor_counts.filter(sample_condition("word", SAMPLE_FRACTION)),
    )
    return top_and_bottom_n(neighbor_counts, col("neighbors"), ["word"], list_length)


def neighbor_count_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    fraction: float = SAMPLE_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Count neighbors over the full corpus for a reproducible random sample of words."""
    contexts = build_phrase_contexts(read_ngrams(spark, data_dir, ngram_files))
    return count_neighbors(contexts, of_words=sample_condition("word", fraction, seed))


def neighbor_count_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    bins: int = 50,
    cutoff: int = 6_000,
) -> DataFrame:
    """Bin the words by neighbor count, with an overflow bin for counts above ``cutoff``."""
    neighbor_counts = count_neighbors(
        build_phrase_contexts(read_ngrams(spark, data_dir, ngram_files))
    )
    return histogram(neighbor_counts, "neighbors", bins, cutoff).withColumnRenamed(
        "n_rows", "n_words"
    )


def ranking_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    list_length: int = 1_000,
) -> DataFrame:
    """Measure the overlap at the top and bottom of the neighbor count and frequency rankings.

    A high overlap means that frequency, which is cheap to compute, is a good proxy for neighbor count.
    """
    ngrams = read_ngrams(spark, data_dir, ngram_files)
    return compute_ranking_overlap(
        count_neighbors(build_phrase_contexts(ngrams)),
        compute_word_totals(ngrams),
        list_length,
    )


def compute_ranking_overlap(
    neighbor_counts: DataFrame, totals: DataFrame, list_length: int
) -> DataFrame:
    """Count the words shared by the neighbor count and frequency rankings, separately for the top and bottom."""
    by_neighbors = top_and_bottom_n(
        neighbor_counts, col("neighbors"), ["word"], list_length
    )
    by_total = top_and_bottom_n(totals, col("total"), ["word"], list_length)
    sides = totals.sparkSession.sql("VALUES ('top'), ('bottom') AS sides(side)")
    return (
        sides.join(by_neighbors, "side", "left")
        .join(by_total, ["side", "word"], "left")
        .groupBy("side")
        .agg(
            count("neighbors").alias("list_size"), count("total").alias("shared_words")
        )
        .withColumn(
            "percent_overlap", expr("try_divide(100 * shared_words, list_size)")
        )
    )


def approx_frequent_words(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    list_length: int = 1_000,
    counters: int = 50_000,
) -> DataFrame:
    """Estimate the most frequent words and the vocabulary size with fixed memory per task.

    Stop words are excluded. The error in each total is less than the sum of all totals divided by ``counters``.
    """
    occurrences = exclude_words(
        explode_words(read_ngrams(spark, data_dir, ngram_files)),
        read_table(spark, data_dir, "stop_words"),
    ).withColumnRenamed("ngram_count", "weight")
    estimates = find_heavy_hitters(occurrences, max(counters, list_length))
    return top_n(estimates, [desc("estimated_total"), "word"], list_length).withColumn(
        "estimated_vocabulary_size",
        occurrences.agg(estimate_distinct_count("word", precision=14)).scalar(),
    )


def approx_neighbor_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    precision: int = 11,
) -> DataFrame:
    """Estimate each word's neighbor count, shuffling one sketch per word instead of pairs."""
    non_self_neighbor = nullif(col("neighbor"), col("word"))
    return (
        build_cooccurrence_pairs(
            build_phrase_contexts(read_ngrams(spark, data_dir, ngram_files))
        )
        .groupBy("word")
        .agg(
            estimate_distinct_count(non_self_neighbor, precision).alias(
                "estimated_neighbors"
            )
        )
    )
