"""Pack tokenized documents into training sequences using online, bounded-space best-fit bin packing.

Each partition keeps a fixed number of open bins. A document goes to the bin with the tightest fit;
if it fits in none, the fullest bin is emitted to make room. Only the bins that are still open at the end
are shuffled, and they are merged a few partitions at a time.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from quadrille.llm.arrays import (
    BATCH_BYTES,
    lengths_to_offsets,
    limit_arrow_batch_size,
    expand_ranges,
    split_batches,
)
from quadrille.llm.vocabularies import Vocabulary, load_vocabulary
from quadrille.runtime import register_module_by_value, stage

PARTITION_SHIFT = 32
PARTITIONS_PER_MERGE = 16
TOKENS_PER_BATCH = 1 << 20
CHUNK_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "input_ids": pa.binary(),
        "pieces": pa.list_(CHUNK_TYPE),
        "leftover": pa.bool_(),
    }
)
REMAINING_CAPACITY_KEY = attrgetter("room")


class DocumentChunk(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class SequenceBin:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[DocumentChunk] = field(default_factory=list)

    def take(self, chunk: DocumentChunk) -> DocumentChunk | None:
        """Append as much of the chunk as fits and return the remainder, if any."""
        head = chunk.ids[: self.room]
        tail = chunk.ids[self.room :]
        self.pieces.append(chunk._replace(ids=head.copy()))
        self.room -= len(head)
        return (
            chunk._replace(start=chunk.start + len(head), ids=tail)
            if len(tail)
            else None
        )


def pack_sequences(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    pad_id: int = 0,
    length: int = 2048,
    n_open: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows and pack them into ``(sequence_id, n_tokens, input_ids, pieces)`` rows.

    Each document is encoded as its token ids followed by ``end_id``, and every token belongs to exactly one
    chunk. ``input_ids`` holds ``length`` little-endian uint32 ids, padded after ``n_tokens``. ``pieces`` lists
    contiguous chunks as ``(doc_id, start, length, doc_tokens, offset)``. Sequence ids are unique but not
    consecutive.

    A document is split only if it exceeds ``length``, or if a sequence would otherwise need more than
    ``max_padding`` padding tokens. At most one sequence per ``PARTITIONS_PER_MERGE`` partitions exceeds that
    limit. Sequences are staged to shared storage, so they do not change when an executor is lost.

    Null or empty text is encoded as just ``end_id``. Duplicate rows are packed separately, null ids are
    preserved, and ties between bins go to the oldest. Empty input returns no rows. Extra columns are ignored.
    """
    if length < 1 or n_open < 1 or max_padding < 0:
        raise ValueError(
            "Packing needs a positive length, an open window, and a padding limit of 0 or more."
        )
    vocabulary = load_vocabulary(tokenizer_path)

    def bins_to_table(bins: Iterable[SequenceBin], seq_ids: Iterable[int]) -> pa.Table:
        rows = [
            _bin_to_row(seq_bin, seq_id, pad_id, seq_bin.room > max_padding)
            for seq_bin, seq_id in zip(bins, seq_ids)
        ]
        return pa.Table.from_pylist(rows, SEQUENCE_SCHEMA)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = pack_best_fit(
            _tokenize(batches, vocabulary, end_id), length, n_open, max_padding
        )
        seq_ids = count(TaskContext.get().partitionId() << PARTITION_SHIFT)
        while bin_batch := list(islice(bins, 1 + TOKENS_PER_BATCH // length)):
            yield from bins_to_table(bin_batch, seq_ids).to_batches()

    def merge_leftovers(table: pa.Table) -> pa.Table:
        table = table.sort_by("sequence_id")
        bins = [_row_to_bin(row, length) for row in table.to_pylist()]
        return bins_to_table(
            merge_bins(bins, max_padding), table["sequence_id"].to_pylist()
        )

    schema = from_arrow_schema(SEQUENCE_SCHEMA)
    packed_df = stage(
        limit_arrow_batch_size(docs_df)
        .selectExpr("bigint(doc_id) AS doc_id", "text")
        .mapInArrow(pack_partition, schema)
    )
    merged_df = (
        packed_df.where("leftover")
        .withColumn(
            "merge_group",
            expr(f"sequence_id DIV {PARTITIONS_PER_MERGE << PARTITION_SHIFT}"),
        )
        .groupBy("merge_group")
        .applyInArrow(merge_leftovers, schema)
    )
    return packed_df.where("NOT leftover").union(merged_df).drop("leftover")


def pack_best_fit(
    chunks: Iterable[DocumentChunk], length: int, n_open: int, max_padding: int
) -> Iterator[SequenceBin]:
    """Pack chunks by best fit, yielding each bin as it closes and then any bins still open."""
    open_bins: list[SequenceBin] = []
    for chunk in chunks:
        while chunk is not None:
            best_idx = bisect_left(
                open_bins, len(chunk.ids), key=REMAINING_CAPACITY_KEY
            )
            if best_idx < len(open_bins):
                seq_bin = open_bins.pop(best_idx)
            elif len(open_bins) < n_open or len(chunk.ids) >= length:
                seq_bin = SequenceBin(length)
            elif open_bins[0].room > max_padding:
                seq_bin = open_bins.pop(0)
            else:
                yield open_bins.pop(0)
                continue
            chunk = seq_bin.take(chunk)
            if seq_bin.room:
                insort(open_bins, seq_bin, key=REMAINING_CAPACITY_KEY)
            else:
                yield seq_bin
    yield from open_bins


def merge_bins(bins: list[SequenceBin], max_padding: int) -> Iterator[SequenceBin]:
    """Move chunks from the emptiest bins into the fullest, so only the last bin can exceed ``max_padding``."""
    pending_bins = deque(sorted(bins, key=REMAINING_CAPACITY_KEY))
    unassigned_chunks = []
    length = pending_bins[0].room + sum(
        len(chunk.ids) for chunk in pending_bins[0].pieces
    )
    while pending_bins or unassigned_chunks:
        seq_bin = pending_bins.popleft() if pending_bins else SequenceBin(length)
        while (seq_bin.room > max_padding or not seq_bin.pieces) and (
            unassigned_chunks or pending_bins
        ):
            unassigned_chunks = unassigned_chunks or pending_bins.pop().pieces
            if (remainder := seq_bin.take(unassigned_chunks.pop())) is not None:
                unassigned_chunks.append(remainder)
        yield seq_bin


def _tokenize(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[DocumentChunk]:
    for batch in split_batches(batches, BATCH_BYTES):
        unique_pre_tokens, indices, doc_offsets = vocabulary.pre_tokens(batch["text"])
        encoded_ids, lengths = vocabulary.encode(unique_pre_tokens)
        starts = lengths_to_offsets(lengths)
        for doc_id, pre_token_idx in zip(
            batch["doc_id"].to_pylist(), np.split(indices, doc_offsets[1:-1])
        ):
            ids = np.append(
                encoded_ids[
                    expand_ranges(starts[pre_token_idx], lengths[pre_token_idx])
                ],
                np.uint32(end_id),
            )
            yield DocumentChunk(doc_id, 0, len(ids), ids)


def _bin_to_row(
    seq_bin: SequenceBin, sequence_id: int, pad_id: int, is_leftover: bool
) -> dict:
    chunks, offset = [], 0
    for chunk in seq_bin.pieces:
        chunks.append(
            (chunk.doc_id, chunk.start, len(chunk.ids), chunk.doc_tokens, offset)
        )
        offset += len(chunk.ids)
    ids = np.concatenate(
        [
            *(chunk.ids for chunk in seq_bin.pieces),
            np.full(seq_bin.room, pad_id, "<u4"),
        ],
        dtype="<u4",
    )
    return dict(
        zip(
            SEQUENCE_SCHEMA.names,
            (sequence_id, offset, ids.tobytes(), chunks, is_leftover),
        )
    )


def _row_to_bin(row: dict, length: int) -> SequenceBin:
    ids = np.frombuffer(row["input_ids"], "<u4")
    chunks = [
        DocumentChunk(
            chunk["doc_id"],
            chunk["start"],
            chunk["doc_tokens"],
            ids[chunk["offset"] :][: chunk["length"]],
        )
        for chunk in row["pieces"]
    ]
    return SequenceBin(length - row["n_tokens"], chunks)


register_module_by_value(__name__)
