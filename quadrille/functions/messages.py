"""Strip headers, signatures and quoted lines from raw messages to prevent topic label leakage."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    split,
)

# Matches a quoted line or the attribution line that introduces it.
QUOTED_LINE_PATTERN = (
    r"writes in|writes:|wrote:|says:|said:|^In article|^Quoted from|^\||^>"
)
# Group 1 captures everything before the last blank or dashes-only line.
BEFORE_SIGNATURE_PATTERN = r"(?s)\A(.*)\n[ \t\r]*+-*+[ \t\r]*+(?:\n.*)?\z"
WHITESPACE_CHARS = " \t\r\n"


def without_headers(message: Column) -> Column:
    """Return the text after the first blank line, or an empty string if there is no blank line."""
    return regexp_extract(message, r"(?s)\n\n(.*)", 1)


def without_signature(text: Column) -> Column:
    """Trim the text and truncate it at the last blank or dashes-only line, unless that is the first line."""
    return regexp_replace(
        btrim(text, lit(WHITESPACE_CHARS)), BEFORE_SIGNATURE_PATTERN, "$1"
    )


def without_quotes(text: Column) -> Column:
    """Remove quoted lines and quote attribution lines."""
    return array_join(
        F.filter(split(text, "\n"), lambda line: ~line.rlike(QUOTED_LINE_PATTERN)), "\n"
    )


PART_REMOVERS = {
    "headers": without_headers,
    "signature": without_signature,
    "quotes": without_quotes,
}


def extract_message_body(
    message: Column | str, remove: Collection[str] = tuple(PART_REMOVERS)
) -> Column:
    """Strip the parts listed in ``remove`` from a message. A null message yields an empty string."""
    if unknown_parts := set(remove) - set(PART_REMOVERS):
        raise ValueError(f"Unknown message parts: {sorted(unknown_parts)}")
    body = coalesce(message, lit(""))
    for part, remove_part in PART_REMOVERS.items():
        if part in remove:
            body = remove_part(body)
    return body
