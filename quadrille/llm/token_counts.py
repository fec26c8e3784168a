"""Compute exact token counts without encoding words that are known to be a single token."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quadrille.llm.arrays import (
    BATCH_BYTES,
    lengths_to_offsets,
    limit_arrow_batch_size,
    slice_by_text_bytes,
)
from quadrille.llm.vocabularies import Vocabulary, load_vocabulary
from quadrille.runtime import register_module_by_value


def find_single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to one token. Each is checked, as merges do not reach every entry."""
    token_strings = pa.array(vocabulary.spellings(), pa.large_string()).unique()
    _, lengths = vocabulary.encode(token_strings)
    return token_strings.filter(lengths == 1)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of ``text``, excluding BOS, EOS and padding tokens.

    Pre-tokens returned by :func:`find_single_token_strings` count as one token. Only the others are encoded,
    each once per batch. No shuffle is required.

    Null and empty texts have zero tokens, and long texts are not truncated. Rows are counted independently,
    and empty input returns no rows. Other columns pass through; an existing ``n_tokens`` is replaced.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    single_token_strings = find_single_token_strings(vocabulary)

    def count_slice(texts: pa.Array) -> np.ndarray:
        distinct, indices, bounds = vocabulary.pre_tokens(texts)
        unmatched_indices = np.flatnonzero(
            ~pc.is_in(distinct, single_token_strings).to_numpy(zero_copy_only=False)
        )
        lengths = np.ones(len(distinct), np.int64)
        _, lengths[unmatched_indices] = vocabulary.encode(
            distinct.take(unmatched_indices)
        )
        return np.diff(lengths_to_offsets(lengths[indices])[bounds])

    @arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    count_slice(texts[rows])
                    for rows in slice_by_text_bytes(texts, BATCH_BYTES)
                ]
            )
        )

    return limit_arrow_batch_size(docs).withColumn("n_tokens", count_tokens_udf("text"))


register_module_by_value(__name__)
