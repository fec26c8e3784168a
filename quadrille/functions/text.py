"""Tokenizers and text normalization. All character classes are Unicode-aware."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
)

SPACE = r"\p{IsWhite_Space}"
NON_WHITESPACE = r"\P{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
LETTER_OR_NUMBER = r"[\p{L}\p{N}]"


def _lower_or_empty(text: Column | str) -> Column:
    return lower(coalesce(text, lit("")))


def _extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on whitespace, preserving case."""
    return _extract_matches(text, f"{NON_WHITESPACE}+")


def split_words(text: Column | str) -> Column:
    """Lowercase text and split it on whitespace, leaving punctuation attached to the tokens."""
    return split_on_whitespace(_lower_or_empty(text))


def split_on_spaces(text: Column | str) -> Column:
    """Split text on ASCII spaces, dropping empty tokens and preserving case."""
    return _extract_matches(text, "[^ ]+")


def extract_words(text: Column | str, min_length: int = 1) -> Column:
    """Extract lowercase tokens made of letters, numbers and underscores. Null text yields an empty array."""
    return _extract_matches(
        _lower_or_empty(text), f"{WORD_CHARACTER}{{{min_length},}}+"
    )


def terms(text: Column | str) -> Column:
    """Extract the terms used by the topic classifiers: words of two or more characters."""
    return extract_words(text, min_length=2)


def word_ngrams(words: Column | str, n: int) -> Column:
    """Build space-joined n-grams from a token array. Fewer than ``n`` tokens yield an empty array."""
    ngram_count = greatest(size(words) - (n - 1), lit(0))
    shifted = [
        F.slice(words, offset + 1, ngram_count).alias(str(offset))
        for offset in range(n)
    ]
    return transform(
        arrays_zip(*shifted),
        lambda ngram: concat_ws(" ", *[ngram[str(offset)] for offset in range(n)]),
    )


def char_ngrams(text: Column | str, min_n: int = 2, max_n: int = 3) -> Column:
    """Extract character n-grams of length ``min_n`` to ``max_n`` after lowercasing and collapsing whitespace.

    A lookahead pattern scans the text once, whereas ``substring`` at every position would
    rescan the UTF-8 bytes and take quadratic time on long texts.
    """
    normalized = regexp_replace(_lower_or_empty(text), f"{SPACE}{{2,}}+", " ")
    return concat(
        *[
            _extract_matches(normalized, f"(?s)(?=(.{{{n}}})).", 1)
            for n in range(min_n, max_n + 1)
        ]
    )


def stem_words(text: Column | str, length: int = 4) -> Column:
    """Extract crude stems: lowercase, replace digits with ``n``, split on non-alphanumerics, truncate to ``length``."""
    masked = regexp_replace(_lower_or_empty(text), r"\p{Nd}", "n")
    return _extract_matches(
        masked, f"({LETTER_OR_NUMBER}{{1,{length}}}){LETTER_OR_NUMBER}*+", 1
    )


def stem_text(text: Column | str, length: int = 4) -> Column:
    """Join the output of :func:`stem_words` into one string, with a space before each stem."""
    return concat_ws(" ", lit(""), stem_words(text, length))
