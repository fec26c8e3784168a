"""Tests token counting and sequence packing against full-text encoding by the tokenizer libraries."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from quadrille.llm.jobs import build_chunk_manifest
from quadrille.llm.packing import DocumentChunk, pack_best_fit, pack_sequences
from quadrille.llm.token_counts import count_tokens, find_single_token_strings
from quadrille.llm.vocabularies import load_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_text,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]


def load_reference_encoder(file_name):
    if file_name.endswith(".model"):
        tokenizer = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(file_name)
        )
        return lambda text: tokenizer.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(file_name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pre_token_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\xa0\x85 ▁'.1é日",
        "  ",
        " ",
        "the",
        "'s",
        "<|endoftext|>",
        "<s>",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)
    ]
    texts += [
        f"a{char}1{char}. {char} \n{char}{char}'s" for char in map(chr, range(0x600))
    ]
    vocabulary = load_vocabulary(tokenizer_path(name))
    encode = load_reference_encoder(name)
    assert vocabulary.can_cut == (name != "word_bpe_49k.json")
    distinct_pre_tokens, indices, offsets = vocabulary.pre_tokens(
        pa.array(["an earlier slice", *texts])[1:]
    )
    ids, lengths = vocabulary.encode(distinct_pre_tokens)
    ids = [part.tolist() for part in np.split(ids, np.cumsum(lengths))]
    for text, text_indices in zip(texts, np.split(indices, offsets[1:-1]), strict=True):
        assert [token for index in text_indices for token in ids[index]] == encode(
            text
        ), text


def test_pre_tokenization_respects_arrow_slice_offset():
    texts = pa.array(["an earlier slice", "héllo wörld", "b c"])[1:]
    distinct_pre_tokens, indices, _ = load_vocabulary(
        tokenizer_path(TOKENIZER_FILES[1])
    ).pre_tokens(texts)
    assert distinct_pre_tokens.take(indices).to_pylist() == [
        "héllo",
        " wörld",
        "b",
        " c",
    ]


def test_single_token_strings_are_verified_by_encoding():
    vocabulary = load_vocabulary(tokenizer_path(TOKENIZER_FILES[0]))
    encode = load_reference_encoder(TOKENIZER_FILES[0])
    single_token_strings = set(find_single_token_strings(vocabulary).to_pylist())
    assert single_token_strings == {" "} | {
        token_text
        for token_text in vocabulary.spellings()
        if len(encode(token_text[1:])) == 1
    }
    assert " the" in single_token_strings


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_tokenizer(spark, scattered, name):
    rows = [*enumerate([*EDGE_CASE_TEXTS, make_text(30_000, 1)]), (None, "x"), (4, "a")]
    encode = load_reference_encoder(name)
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
            "*", "'old' AS n_tokens"
        ),
        tokenizer_path(name),
    )
    assert_same_rows(
        collect_tuples(counts_df.select("doc_id", "n_tokens")),
        [(n, len(encode(text))) for n, text in rows],
    )
    assert_conflicting_columns_preserved(counts_df)


def test_best_fit_emits_the_fullest_window_when_none_fits():
    chunks = [
        DocumentChunk(n, 0, size, np.zeros(size))
        for n, size in enumerate([6, 7, 2, 5, 4, 23])
    ]
    windows = [
        [(chunk.doc_id, len(chunk.ids)) for chunk in window.pieces]
        for window in pack_best_fit(chunks, 10, 2, 10)
    ]
    assert windows == [
        [(1, 7), (2, 2)],
        [(0, 6), (4, 4)],
        [(5, 10)],
        [(5, 10)],
        [(3, 5), (5, 3)],
    ]


@pytest.mark.parametrize(
    ("length", "n_open", "max_padding"), [(2048, 64, 16), (100, 3, 0), (300, 4, 40)]
)
def test_packed_sequences_round_trip_all_documents(
    spark, scattered, length, n_open, max_padding
):
    rng = random.Random(1)
    encode = load_reference_encoder(TOKENIZER_FILES[1])
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(5_000, "long"),
        *(make_text(rng.randrange(200), n) for n in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    options = {
        "end_id": 1,
        "pad_id": 9,
        "length": length,
        "n_open": n_open,
        "max_padding": max_padding,
    }
    packed_df = pack_sequences(
        with_conflicting_columns(make_documents_df(spark, rows)),
        tokenizer_path(TOKENIZER_FILES[1]),
        **options,
    )
    sequences, tokens_by_doc = packed_df.collect(), {}
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.input_ids, "<u4").tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == offset and chunk.length > 0
            offset += chunk.length
            tokens_by_doc.setdefault((chunk.doc_id, chunk.doc_tokens), []).extend(
                enumerate(ids[chunk.offset : offset], chunk.start)
            )
        assert offset == sequence.n_tokens and ids[offset:] == [9] * (length - offset)
    expected = {doc_id: [*encode(text), 1] for doc_id, text in rows}
    assert {key: sorted(ids) for key, ids in tokens_by_doc.items()} == {
        (n, len(ids)): [*enumerate(ids)] for n, ids in expected.items()
    }
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(length - sequence.n_tokens > max_padding for sequence in sequences) <= 1
    for chunk in build_chunk_manifest(packed_df).collect():
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(expected[chunk.doc_id][chunk.start :][: chunk.length], "<u4")
        )


def test_packing_preserves_duplicate_rows(spark):
    (sequence,) = pack_sequences(
        make_documents_df(spark, [(1, "a"), (1, "a")]),
        tokenizer_path(TOKENIZER_FILES[1]),
        end_id=1,
    ).collect()
    assert [tuple(chunk) for chunk in sequence.pieces] == [
        (1, 0, 2, 2, 0),
        (1, 0, 2, 2, 2),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert (
        collect_tuples(
            count_tokens(
                make_documents_df(spark, []), tokenizer_path(TOKENIZER_FILES[0])
            )
        )
        == []
    )
    assert collect_tuples(
        count_tokens(
            make_documents_df(spark, [(1, None)]), tokenizer_path(TOKENIZER_FILES[0])
        )
    ) == [(1, None, 0)]
    assert (
        collect_tuples(
            pack_sequences(
                make_documents_df(spark, []),
                tokenizer_path(TOKENIZER_FILES[1]),
                end_id=1,
            )
        )
        == []
    )
