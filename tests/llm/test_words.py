"""Tests word hashing, the packed postings shuffle and connected components against plain Python references."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quadrille.llm import postings
from quadrille.llm.components import connected_components
from quadrille.llm.documents import select_keyed_texts
from quadrille.llm.words import ALPHANUMERIC_TABLE, WHITESPACE_TABLE, WordBatch
from quadrille.runtime import create_local_df
from tests.llm.support import ASCII_LOWER, EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_same_rows, collect_tuples

TEXTS = [
    *EDGE_CASE_TEXTS,
    "abcdefgh abcdefghi ABCDEFGHI abcdefghabcdefgh",
    "12345678abcdefghijklmnop 12345678ijklmnopabcdefgh",
]


@pytest.mark.parametrize(
    ("letters", "pattern"),
    [
        (WHITESPACE_TABLE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["space", "alphanumeric"],
)
def test_hashes_map_one_to_one_to_words(letters, pattern):
    expected = [
        re.findall(pattern, (text or "").translate(ASCII_LOWER)) for text in TEXTS * 2
    ]
    word_batch = WordBatch(pa.array(["skipped", *TEXTS * 2])[1:], letters)
    assert word_batch.counts.tolist() == [len(words) for words in expected]
    for length in (1, 3):
        ngrams = [
            tuple(words[i : i + length])
            for words in expected
            for i in range(len(words) - length + 1)
        ]
        hashes = word_batch.grams(length)[word_batch.room >= length].tolist()
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )
    spans = word_batch.locate(
        np.arange(len(word_batch)), np.arange(len(word_batch)) + 1
    )
    word_bytes = [
        (TEXTS * 2)[row].encode()[start:stop]
        for row, start, stop in zip(
            word_batch.rows, spans["start_byte"], spans["stop_byte"]
        )
    ]
    assert [word.lower().decode() for word in word_bytes] == sum(expected, [])


@pytest.mark.parametrize(
    "fan_out", [4096, 4, 3], ids=["direct", "one_relay", "two_relays"]
)
def test_shared_postings_report_document_frequency_across_blocks_and_buckets(
    spark, scattered, monkeypatch, fan_out
):
    monkeypatch.setattr(postings, "MOST_FAN_OUT", fan_out)
    monkeypatch.setattr(postings, "BLOCK_POSTINGS", 20)
    monkeypatch.setattr(postings, "BUCKET_POSTINGS", 50)
    rng = random.Random(1)
    rows = [
        (n, " ".join(["hot", *map(str, rng.sample(range(400), 5))])) for n in range(90)
    ]

    def build_postings(batch):
        word_batch = WordBatch(batch["text"], WHITESPACE_TABLE)
        batch_postings = postings.create_postings(word_batch.hashes, word_batch.rows)
        batch_postings["detail"] = word_batch.room
        return (
            pa.record_batch({"doc_id": batch["document"].field("doc_id")}),
            batch_postings,
        )

    def build_result(units, shared_postings):
        doc_ids = units["doc_id"].take(shared_postings["unit"])
        return pa.table(
            {
                "id": doc_ids,
                "room": shared_postings["detail"].astype(int),
                "n": shared_postings["holders"],
            }
        )

    doc_frequencies = Counter(word for _, text in rows for word in text.split())
    texts_df = select_keyed_texts(make_documents_df(spark, rows))
    assert_same_rows(
        collect_tuples(
            postings.find_shared_postings(
                texts_df,
                build_postings,
                build_result,
                "id long, room long, n long",
                540,
            )
        ),
        [
            (n, 6 - i, doc_frequencies[word])
            for n, text in rows
            for i, word in enumerate(text.split())
            if doc_frequencies[word] > 1
        ],
    )


@pytest.mark.parametrize("fan_out", [4096, 3], ids=["direct", "two_relays"])
def test_ranked_postings_identify_first_document_containing_each_word(
    spark, scattered, monkeypatch, fan_out
):
    for name, value in {
        "MOST_FAN_OUT": fan_out,
        "BLOCK_POSTINGS": 20,
        "BUCKET_POSTINGS": 50,
    }.items():
        monkeypatch.setattr(postings, name, value)
    rng = random.Random(2)
    words_by_doc = {
        n: ["hot", *map(str, rng.sample(range(400), 5))]
        for n in rng.sample(range(-45, 45), 90)
    }

    def build_postings(batch):
        word_batch = WordBatch(batch["text"], WHITESPACE_TABLE)
        doc_ids = batch["document"].field("doc_id")
        batch_postings = postings.create_postings(word_batch.hashes, word_batch.rows)
        batch_postings["detail"], batch_postings["rank"] = (
            word_batch.room,
            doc_ids.to_numpy()[word_batch.rows],
        )
        return pa.record_batch({"doc_id": doc_ids}), batch_postings

    def build_result(units, shared_postings):
        matched_units = units.take(shared_postings["unit"])
        columns = [
            matched_units["doc_id"],
            matched_units["unit"],
            shared_postings["detail"].astype(int),
            shared_postings["first_unit"],
        ]
        return pa.table(columns, ["id", "unit", "room", "first"])

    texts_df = select_keyed_texts(
        make_documents_df(
            spark, [(n, " ".join(words)) for n, words in words_by_doc.items()]
        )
    )
    schema = "id long, unit long, room long, first long"
    actual = collect_tuples(
        postings.find_shared_postings(
            texts_df, build_postings, build_result, schema, 540, ranked=True
        )
    )
    doc_id_by_unit = {unit: doc_id for doc_id, unit, _, _ in actual}
    inverted_index = {
        word: [n for n in words_by_doc if word in words_by_doc[n]]
        for words in words_by_doc.values()
        for word in words
    }
    assert_same_rows(
        [
            (doc_id, words_by_doc[doc_id][-n_remaining], doc_id_by_unit[first_unit])
            for doc_id, _, n_remaining, first_unit in actual
        ],
        [
            (n, word, min(doc_ids))
            for word, doc_ids in inverted_index.items()
            if len(doc_ids) > 1
            for n in doc_ids
        ],
    )


@pytest.mark.parametrize(
    ("n_buckets", "n_hops"), [(1, 1), (4096, 1), (4097, 2), (10**7, 2), (10**8, 3)]
)
def test_router_sends_token_to_one_bucket_with_bounded_fan_out(n_buckets, n_hops):
    router = postings.ButterflyRouter.over(n_buckets)
    tokens = np.random.default_rng(3).integers(2**64, size=20_000, dtype="u8")
    assert router.n_hops == n_hops and router.n_buckets >= n_buckets
    for block in range(0, 20 << 36, 1 << 36):
        bucket = router.entrance(block)
        for hop in range(n_hops):
            buckets = router.onward(bucket, hop, tokens)
            assert len(set(buckets.tolist())) <= postings.MOST_FAN_OUT
            bucket = int(buckets[0])
        assert bucket == tokens[0] % router.n_buckets


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(199, n) for n in range(100, 130)]
        + [(301, 300), (300, 301)]
    )
    nodes_by_component = {}
    for node, component in collect_tuples(
        connected_components(create_local_df(spark, edges, "a long, b long"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(41)),
        [*range(100, 130), 199],
        [300, 301],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
