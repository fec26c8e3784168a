"""Format and parse quoted string literals. Parsing uses regexes, so file contents are never evaluated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

# Matches a single- or double-quoted literal in which a backslash escapes the next character.
STRING_LITERAL_PATTERN = r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
ESCAPED_CHAR_PATTERN = r"""\\([\\'"])"""


def quoted(word: Column) -> Column:
    """Escape ``word`` and wrap it in single quotes, or in double quotes if that avoids escaping any quotes."""
    quote = when(word.contains("'") & ~word.contains('"'), '"').otherwise("'")
    backslash_escaped = replace(word, lit("\\"), lit("\\\\"))
    return concat(
        quote, replace(backslash_escaped, quote, concat(lit("\\"), quote)), quote
    )


def extract_string_literals(line: Column | str) -> Column:
    """Extract the unescaped values of all string literals in ``line``, in order."""
    return transform(
        regexp_extract_all(line, lit(STRING_LITERAL_PATTERN), 0),
        lambda literal: regexp_replace(
            substring(literal, 2, length(literal) - 2), ESCAPED_CHAR_PATTERN, "$1"
        ),
    )
