"""Exact set similarity search over documents' word sets, without an all-pairs comparison.

Five techniques prune the search space (Bayardo et al. 2007; Xiao et al. 2008; Wang et al. 2016; Sandes et al. 2020):

* Grouping: documents of equal size that differ only in words found nowhere else are equivalent. Each
  such *family*, for example a group of exact duplicates, is searched once.
* Prefix filtering: with words sorted by ascending document frequency, a similar pair's first shared word
  appears early in both documents. Frequent words, which would match nearly everything, are excluded from the join.
* Hash partitioning: with words hashed into m classes, two of a pair's first m + 1 shared words fall into the same
  class. The join key is therefore a size band and two words; single-word keys are used only where one may suffice.
* Bitmap filtering: each bit that differs between two hashed bitmaps implies a word that only one document contains.
* Verification: the exact overlap is computed only for the candidate pairs that pass these filters.

Documents stay in long format (one row per word) throughout, so no document has to fit into a single row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    sqrt,
    struct,
    when,
)

from quadrille.functions.similarity import set_scores
from quadrille.operators.joins import rebalance_for_join, salted_join, add_column_suffix
from quadrille.operators.ranking import top_n_per_group, top_n
from quadrille.runtime import checkpoint, stage

# Floating-point tolerance, so that pairs exactly on the threshold are not dropped.
SLACK = 1e-9
# Number of rarest words per document used to generate the seed pairs that set the top-N threshold.
PROBED_WORDS = 2
# Independent 64-bit bitmap filters; a dissimilar pair of short documents rarely passes all of them.
BITMAPS = ("bitmap1", "bitmap2", "bitmap3")
# Larger documents are not sorted in a single task. All their words are treated as rarest, so no pair is missed.
MOST_ORDERED_WORDS = 1_000_000
# Larger bands use more hash classes, so that the number of word pairs grows linearly with document size.
WORDS_PER_CLASS = 16


@dataclass(frozen=True)
class MinCosine:
    """Requires a cosine similarity of at least ``threshold``."""

    threshold: float

    def needed(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum overlap required between two documents of these sizes."""
        return self.threshold * sqrt(size_a * size_b) - SLACK

    def needed_with_smaller(self, size: Column) -> Column:
        """Return the minimum overlap required with any document of equal or smaller size."""
        return self.threshold**2 * size - SLACK


@dataclass(frozen=True)
class MinJaccard:
    """Requires a Jaccard similarity of at least ``threshold``."""

    threshold: float

    def needed(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum overlap required between two documents of these sizes."""
        return self.threshold / (1 + self.threshold) * (size_a + size_b) - SLACK

    def needed_with_smaller(self, size: Column) -> Column:
        """Return the minimum overlap required with any document of equal or smaller size."""
        return self.threshold * size - SLACK


SimilarityThreshold = MinCosine | MinJaccard


def find_similar_pairs(
    doc_words: DataFrame, requirement: SimilarityThreshold
) -> DataFrame:
    """Return all pairs ``doc_a < doc_b`` that meet the similarity threshold, given ``(doc, word)`` rows.

    Each pair also includes its ``shared`` word count and the four similarity scores.
    """
    words, docs = _profile_documents(doc_words)
    families = checkpoint(_aggregate_families(docs))
    inter_family_pairs = _find_inter_family_pairs(
        _build_postings(words, families), requirement
    )
    return _expand_to_document_pairs(
        inter_family_pairs.unionByName(_find_intra_family_pairs(families, requirement)),
        docs,
    )


def find_top_similar_pairs(doc_words: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` pairs ranked by Jaccard similarity, breaking ties by document name.

    A few seed pairs per document are scored first. Their ``n``-th best score is a lower bound on the
    final ``n``-th best score, so a single search at that threshold finds the full result.
    """
    words, docs = _profile_documents(doc_words)
    families = checkpoint(_aggregate_families(docs))
    # The first n + 1 members suffice: a pair with any later member ranks below n equally similar pairs.
    first_members = checkpoint(
        top_n_per_group(docs.select("family", "doc"), ["family"], ["doc"], n + 1)
    )

    def select_top_pairs(family_pairs: DataFrame) -> DataFrame:
        pairs = _expand_to_document_pairs(family_pairs, first_members)
        return checkpoint(top_n(pairs, [desc("jaccard"), "doc_a", "doc_b"], n))

    top_pairs = select_top_pairs(_find_intra_family_pairs(families, MinJaccard(1.0)))
    if top_pairs.count() == n:
        return top_pairs
    postings = _build_postings(words, families)
    intra_family_pairs = _find_intra_family_pairs(families, MinJaccard(0))
    for seed_postings in (
        postings.filter(f"shareable - remaining < {PROBED_WORDS}"),
        postings,
    ):
        top_pairs = select_top_pairs(
            _with_shared_word_counts(
                _generate_seed_pairs(seed_postings), postings
            ).unionByName(intra_family_pairs)
        )
        n_pairs, min_score = top_pairs.selectExpr("count(*)", "min(jaccard)").first()
        if n_pairs == n:
            break
    # If seeding with all words yields fewer than n pairs, fewer than 2n families have any overlap.
    requirement = MinJaccard(min_score if n_pairs == n else 0)
    return select_top_pairs(
        _find_inter_family_pairs(postings, requirement).unionByName(intra_family_pairs)
    )


def _generate_seed_pairs(postings: DataFrame) -> DataFrame:
    """Pair each family with the smallest family containing each of its words, using one join row per posting."""
    smallest_per_word = postings.groupBy("word").agg(
        F.min(struct("size", "family")).alias("other")
    )
    return (
        postings.join(rebalance_for_join(smallest_per_word), "word")
        .filter("family <> other.family")
        .selectExpr(
            "family AS family_a",
            "other.family AS family_b",
            "size AS size_a",
            "other.size AS size_b",
        )
        .distinct()
    )


def _profile_documents(doc_words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(doc, word, holders)`` rows and ``(doc, family, size, shareable, *BITMAPS)`` profiles.

    A word is shareable if its document frequency, ``holders``, exceeds 1. Documents are grouped into families by a
    128-bit fingerprint of their size and shareable words. Each family gets a numeric ID to reduce shuffle size.
    """
    distinct_words = doc_words.select("doc", "word").distinct()
    doc_frequencies = (
        distinct_words.groupBy("word")
        .agg(count("doc").alias("holders"))
        .filter("holders > 1")
    )
    words = checkpoint(
        distinct_words.join(rebalance_for_join(doc_frequencies), "word", "left")
    )
    hash_exprs = [
        f"hex(xxhash64({seed}, count(*), bit_xor(xxhash64({seed}, word)) FILTER (WHERE holders > 1)))"
        for seed in (1, 2)
    ]
    docs = words.groupBy("doc").agg(
        expr(f"concat_ws('-', {', '.join(hash_exprs)}) AS fingerprint"),
        expr("count(*) AS size"),
        expr("count(holders) AS shareable"),
        *[
            expr(
                f"bit_xor(shiftleft(1L, pmod(hash({seed}, word), 64))) FILTER (WHERE holders > 1) AS {name}"
            )
            for seed, name in enumerate(BITMAPS)
        ],
    )
    docs = checkpoint(
        docs.filter("shareable > 0").withColumn("number", monotonically_increasing_id())
    )
    family_ids = docs.groupBy("fingerprint").agg(F.min("number").alias("family"))
    return words, checkpoint(
        docs.join(rebalance_for_join(family_ids), "fingerprint").drop(
            "fingerprint", "number"
        )
    )


def _aggregate_families(docs: DataFrame) -> DataFrame:
    """Return one row per family, with its ``members`` count and a representative ``doc``."""
    return docs.groupBy("family", "size", "shareable", *BITMAPS).agg(
        F.min("doc").alias("doc"), count("*").alias("members")
    )


def _build_postings(words: DataFrame, families: DataFrame) -> DataFrame:
    """Return one row per family and shareable word; ``remaining`` counts that word and all more frequent ones."""
    is_oversized = col("shareable") > MOST_ORDERED_WORDS
    frequency_window = Window.partitionBy(
        "doc", when(is_oversized, col("word"))
    ).orderBy(desc("holders"), "word")
    return checkpoint(
        words.filter("holders > 1")
        .join(families, "doc")
        .withColumn(
            "remaining",
            when(is_oversized, col("shareable")).otherwise(
                row_number().over(frequency_window)
            ),
        )
        .select("word", "family", "size", "shareable", *BITMAPS, "remaining")
    )


def _find_intra_family_pairs(
    families: DataFrame, requirement: SimilarityThreshold
) -> DataFrame:
    """Return a self-pair for each family whose members meet the similarity threshold with each other."""
    size = col("size")
    return (
        families.filter("members > 1")
        .filter(col("shareable") >= requirement.needed(size, size))
        .selectExpr(
            "family AS family_a",
            "family AS family_b",
            "size AS size_a",
            "size AS size_b",
            "shareable AS shared",
        )
    )


def _find_inter_family_pairs(
    postings: DataFrame, requirement: SimilarityThreshold
) -> DataFrame:
    """Return the pairs of different families that meet the similarity threshold; side ``a`` is the larger."""
    min_overlap = requirement.needed(col("size_a"), col("size_b"))
    hamming_distance = greatest(
        *[expr(f"bit_count({name}_a ^ {name}_b)") for name in BITMAPS]
    )
    candidates = (
        _meetings(postings, requirement)
        .filter(
            (col("shareable_a") + col("shareable_b") - hamming_distance) / 2
            >= min_overlap
        )
        .filter(least("most_shared_a", "most_shared_b") >= min_overlap)
        .filter("size_a > size_b OR (size_a = size_b AND family_a > family_b)")
        .select("family_a", "family_b", "size_a", "size_b")
        .distinct()
    )
    return _with_shared_word_counts(candidates, postings).filter(
        col("shared") >= min_overlap
    )


def _meetings(postings: DataFrame, requirement: SimilarityThreshold) -> DataFrame:
    """Generate candidate pairs: one row per join key that two families share in the size band of side ``a``."""
    join_keys = stage(_build_join_keys(postings, requirement))
    larger, smaller = (
        join_keys.filter(condition).drop("as_larger")
        for condition in ("as_larger", "NOT as_larger")
    )
    sides = add_column_suffix(larger, "_a", ["key"]), add_column_suffix(
        smaller, "_b", ["key"]
    )
    return salted_join(*sides, "key", "family_b", n_divided=smaller.count())


def _build_join_keys(
    postings: DataFrame, requirement: SimilarityThreshold
) -> DataFrame:
    """Build each family's join keys: ``as_larger`` in its own band, and as the smaller side in all feasible bands.

    Band ``n`` covers the sizes in ``(2 ** (n - 1), 2 ** n]``. ``most_shared`` is an upper bound on the
    overlap of a pair that first matches on a key. Where a pair's overlap may be no greater than the
    number of hash classes, the keys are ``single`` words.
    """
    size = col("size")
    band_min_size = col("lowest")
    as_larger = col("as_larger")
    band_expr = "IF(size = 1, 0, length(bin(size - 1)))"
    max_band = postings.selectExpr(f"coalesce(max({band_expr}), 0)").first()[0]
    band_min_overlap = requirement.needed_with_smaller(band_min_size)
    smaller_min_overlap = greatest(
        band_min_overlap, requirement.needed(greatest(size, band_min_size), size)
    )
    family_columns = ["family", "size", "shareable", *BITMAPS, "as_larger"]
    word_classes = (
        postings.withColumn("band", expr(f"explode(sequence({band_expr}, {max_band}))"))
        .withColumn("lowest", expr("shiftleft(1L, band) DIV 2 + 1"))
        .filter(col("shareable") >= band_min_overlap)
        .withColumn(
            "as_larger",
            expr(f"explode(IF(band = {band_expr}, array(true, false), array(false)))"),
        )
        .withColumn(
            "n_classes", expr(f"greatest(shiftleft(1L, band) DIV {WORDS_PER_CLASS}, 1)")
        )
        .withColumn(
            "needs",
            when(as_larger, requirement.needed_with_smaller(size)).otherwise(
                smaller_min_overlap
            ),
        )
        .withColumn(
            "single",
            when(as_larger, band_min_overlap).otherwise(smaller_min_overlap)
            <= col("n_classes"),
        )
        .filter("least(shareable, remaining + n_classes) >= needs")
        .groupBy(
            *family_columns,
            "band",
            "n_classes",
            "needs",
            "single",
            expr("pmod(xxhash64(word), n_classes)"),
        )
        .agg(expr("collect_list(struct(word, remaining)) AS words"))
    )
    return (
        word_classes.withColumn("one", explode("words"))
        .withColumn("other", explode("words"))
        .filter(
            "IF(one.word = other.word, single, one.word < other.word AND (as_larger OR NOT single))"
        )
        .withColumn("earlier", expr("IF(one.word = other.word, 0, n_classes)"))
        .withColumn(
            "most_shared", expr("earlier + least(one.remaining, other.remaining)")
        )
        .filter("most_shared >= needs")
        .selectExpr(
            *family_columns,
            "most_shared",
            "xxhash64(band, one.word, other.word) AS key",
        )
    )


def _with_shared_word_counts(candidates: DataFrame, postings: DataFrame) -> DataFrame:
    return (
        candidates.join(postings.selectExpr("family AS family_b", "word"), "family_b")
        .join(
            postings.selectExpr("family AS family_a", "word"),
            ["family_a", "word"],
            "left_semi",
        )
        .groupBy(candidates.columns)
        .agg(count("*").alias("shared"))
    )


def _expand_to_document_pairs(family_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand family pairs into scored pairs of their ``members``."""
    members = members.select("family", "doc")
    pairs_with_doc_a = family_pairs.join(add_column_suffix(members, "_a"), "family_a")
    return (
        salted_join(
            pairs_with_doc_a, add_column_suffix(members, "_b"), "family_b", "doc_b"
        )
        .filter("family_a <> family_b OR doc_a < doc_b")
        .select(
            least("doc_a", "doc_b").alias("doc_a"),
            greatest("doc_a", "doc_b").alias("doc_b"),
            "shared",
            *[score.alias(name) for name, score in set_scores().items()],
        )
    )
