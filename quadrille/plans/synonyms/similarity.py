"""Score pairwise term similarity. Words that occur in similar contexts are synonym candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, size

from quadrille.functions.similarity import SCORES, comparable, set_scores
from quadrille.operators.cooccurrence import (
    build_stripes,
    build_inverted_index,
    build_phrase_contexts,
    compute_word_totals,
)
from quadrille.operators.overlaps import (
    find_nearest_stripes,
    estimate_cosine_similarities,
    measure_workload,
    compute_stripe_overlaps,
)
from quadrille.operators.ranking import top_and_bottom_n
from quadrille.plans.synonyms.inputs import (
    BASIS_SIZE,
    VOCABULARY_SIZE,
    build_corpus_stripes,
    derive_word_lists,
    load_stripes,
    read_ngrams,
    materialize_stripes,
    materialize_word_lists,
    build_word_lists,
)
from quadrille.runtime import (
    broadcast_if_small,
    checkpoint,
    repartition_if_small,
    stage,
    compute_task_count,
)
from quadrille.sources.ngrams import parse_ngram_lines, parse_valid_ngrams
from quadrille.sources.outputs import Outputs
from quadrille.sources.tables import read_lines, read_table


def score_stripes(stripes: DataFrame) -> DataFrame:
    """Return sizes, shared word counts and the four similarity scores for each pair of overlapping stripes."""
    stripes_with_size = stripes.select(
        "term", "stripe", size("stripe").cast("long").alias("size")
    )
    return (
        compute_stripe_overlaps(stripes_with_size)
        .withColumns(set_scores())
        .selectExpr(
            "term_a", "term_b", "size_a", "size_b", "shared AS shared_words", *SCORES
        )
    )


def synonym_detection(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
    n_pairs: int = 20,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Find the most and least similar word pairs from raw n-gram lines.

    Saves ``line_counts`` (valid and skipped lines), ``vocabulary``, ``basis``, ``stripes`` and
    ``pair_scores``. With ``resume``, the job continues after the last step that an interrupted run
    completed in the same ``output_dir``.
    """
    outputs = Outputs(spark, output_dir, resume)
    lines = read_lines(spark, data_dir, "ngram_lines", ngram_files).select("line")
    outputs.step(
        "line_counts",
        lambda: parse_ngram_lines(lines).groupBy("status").count(),
        [lines],
    )
    ngrams = parse_valid_ngrams(repartition_if_small(lines))
    stop_words = read_table(spark, data_dir, "stop_words")
    word_lists = materialize_word_lists(
        outputs, ngrams, stop_words, vocabulary_size, basis_size
    )
    stripes = materialize_stripes(outputs, ngrams, word_lists)
    scores = outputs.step(
        "pair_scores", lambda: score_stripes(stripes), after="stripes"
    )
    pair_keys = ["term_a", "term_b"]
    return top_and_bottom_n(
        scores.select(*pair_keys, *SCORES),
        comparable("cosine"),
        pair_keys,
        n_pairs,
        ("most", "least"),
    )


def term_similarity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    stripes_path: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute cosine, Jaccard, overlap and Dice scores for every pair of terms that share a basis word.

    Saves ``term_scores``, sorted by descending cosine similarity.
    """
    stripes = load_stripes(spark, data_dir, stripes_path, vocabulary_size, basis_size)
    sorted_scores = stage(score_stripes(stripes)).orderBy(
        desc("cosine"), "term_a", "term_b"
    )
    return Outputs(spark, output_dir).save("term_scores", sorted_scores)


def nearest_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    n_candidates: int = 5,
    stripes_path: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
) -> DataFrame:
    """Return the top synonym candidates for each vocabulary term, ranked by cosine similarity."""
    stripes = load_stripes(spark, data_dir, stripes_path, vocabulary_size, basis_size)
    return find_nearest_stripes(stripes, n_candidates).selectExpr(
        "term_a AS term",
        "rank",
        "term_b AS candidate",
        "shared AS shared_words",
        "cosine",
    )


def approx_term_similarity(
    spark: SparkSession,
    data_dir: str,
    *,
    min_cosine: float = 0.5,
    sketch_size: int = 64,
    stripes_path: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
) -> DataFrame:
    """Find highly similar term pairs with MinHash banding and estimate their scores from stripe samples."""
    stripes = load_stripes(spark, data_dir, stripes_path, vocabulary_size, basis_size)
    return estimate_cosine_similarities(stripes, min_cosine, sketch_size)


def basis_all_pairs_cosine(
    spark: SparkSession,
    data_dir: str,
    *,
    stripes_path: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
) -> DataFrame:
    """Compute cosine similarity for all column pairs of the co-occurrence matrix, including disjoint ones.

    The result has one row per pair of basis words, so its size depends only on ``basis_size``.
    With ``stripes_path``, the basis is every word in the saved stripes, and ``ValueError`` is raised
    if there are more than ``basis_size``.
    """
    if stripes_path:
        stripes = load_stripes(
            spark, data_dir, stripes_path, vocabulary_size, basis_size
        )
        word_lists = derive_word_lists(stripes)
        if word_lists.basis.count() > basis_size:
            raise ValueError(
                f"The stripes hold more than {basis_size:,} words; raise basis_size to pair them all."
            )
    else:
        stripes, word_lists = build_corpus_stripes(
            spark, data_dir, vocabulary_size, basis_size
        )
    column_stripes = build_inverted_index(stripes).selectExpr(
        "basis_word AS term", "terms AS stripe"
    )
    nonzero_scores = score_stripes(checkpoint(column_stripes)).selectExpr(
        "term_a AS word_a", "term_b AS word_b", "shared_words AS shared_terms", "cosine"
    )
    basis_lookup = broadcast_if_small(
        word_lists.basis.selectExpr("rank AS partner_rank", "word AS partner"),
        basis_size,
    )
    all_pairs = (
        word_lists.basis.repartition(compute_task_count(spark, basis_size**2, 2e5, 2e7))
        .withColumn(
            "partner_rank", expr(f"explode(sequence(rank + 1, rank + {basis_size}))")
        )
        .join(basis_lookup, "partner_rank")
        .selectExpr(
            "least(word, partner) AS word_a", "greatest(word, partner) AS word_b"
        )
    )
    return all_pairs.join(nonzero_scores, ["word_a", "word_b"], "left").fillna(0)


def similarity_workload_size(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram_files: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
    basis_size: int = BASIS_SIZE,
) -> DataFrame:
    """Report the size of the pairwise comparison workload and the sparsity of the co-occurrence matrix."""
    ngrams = read_ngrams(spark, data_dir, ngram_files)
    totals = checkpoint(compute_word_totals(ngrams))
    word_lists = build_word_lists(
        totals, read_table(spark, data_dir, "stop_words"), vocabulary_size, basis_size
    )
    workload = measure_workload(
        build_stripes(build_phrase_contexts(ngrams), word_lists)
    )
    n_terms = word_lists.vocabulary.count()
    n_entries = n_terms * min(n_terms, basis_size)
    metrics = {
        "n_stripes": workload.n_stripes,
        "matrix_entries": n_entries,
        "matrix_ones": workload.n_postings,
        "matrix_zeros": n_entries - workload.n_postings,
        "longest_list": workload.longest_list,
        "emitted_pairs": workload.emitted_pairs,
    }
    return totals.selectExpr(
        "count(*) AS n_words",
        "count(*) * (count(*) - 1) DIV 2 AS word_pairs",
        *[f"{value}L AS {name}" for name, value in metrics.items()],
    )
