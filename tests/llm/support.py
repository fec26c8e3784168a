"""Synthetic texts and small DataFrames for testing the training-data operators."""

from __future__ import annotations

import os
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from quadrille.runtime import create_local_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for their internal helper columns.
CONFLICTING_COLUMNS = (
    "document size digest node start stop count rank unit stretch pieces leftover prediction spans vector lot "
    "shard_seed shard_node slot_order slot_cell removed_spans_found fingerprint part"
).split()
# Edge cases for tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  \n\t ",
    "a",
    "Two  spaces,\ttab \n line \r\n end ",
    "it's 're ' s 12 3.5 <|endoftext|> x<|endoftext|>  <|endoftext|> <s> </s> <unk> <0x41>",
    "no  break     em  　 wide \x85 next \x1c   ▁ mark▁ ▁▁ x",
    "\x00 nul\x00byte \x7f",
    "Ünïcödé ÉTÉ été straße 日本語 のテキスト 😀 👩‍👩‍👧 ﬁ Привет мир",
    " " * 700 + "x" + "y" * 900,
]


def make_words(n, seed):
    """Generate ``n`` random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 19)))
        for _ in range(n)
    ]


def make_text(n, seed):
    return " ".join(make_words(n, seed))


def replace_random_words(text, n_edits, seed):
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    words, rng = text.split(), random.Random(seed)
    for replacement in make_words(n_edits, f"edit-{seed}"):
        words[rng.randrange(len(words))] = replacement
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def make_documents_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df):
    assert {tuple(row) for row in df.select(CONFLICTING_COLUMNS).collect()} == {
        tuple(CONFLICTING_COLUMNS)
    }


def tokenizer_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
