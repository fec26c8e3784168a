"""Find hashed tokens shared by multiple texts, shuffling postings as compressed arrays.

A corpus has roughly as many shingles or signatures as words, and most occur only once. One Spark row per
posting would cost more than the texts themselves, so postings are batched and compressed:

1. Each task groups its texts into blocks and sends one request per distinct token in a block to that
   token's bucket. This limits skew: even a token found in a third of all texts is sent once per block.
2. Each bucket sums the occurrence counts per token and responds only for tokens that occur more than once.
3. Responses are joined back to the originating block's rows, which the caller reads one block at a time.

Blocks and buckets both hold a bounded number of postings regardless of corpus size. Beyond a few
thousand buckets, a block's arrays would shrink to single postings and a hot token would overload its
bucket. Requests are then routed through relays, each of which merges the requests of several blocks into
one per token. One layer of relays handles about 100 TB of text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrille.llm.arrays import run_start_mask, mix64, release_memory, split_batches
from quadrille.runtime import register_module_by_value, compute_task_count

BLOCK_POSTINGS = 1 << 18
BLOCK_UNITS = 1 << 12
BUCKET_POSTINGS = 1 << 19
LEAST_BUCKET_POSTINGS = 1 << 17
MOST_FAN_OUT = 1 << 12
# Relays send requests just as blocks do, so their ids start above all block ids.
FIRST_RELAY = 1 << 62

# The caller sets the first four fields. A unit is the item being indexed, such as a text or a span of one.
POSTING = np.dtype(
    [
        ("token", "u8"),
        ("unit", "u4"),
        ("detail", "u4"),
        ("rank", "i8"),
        ("holders", "i8"),
        ("first_unit", "i8"),
    ]
)
MESSAGE_COLUMNS = "bucket bigint, block bigint, postings binary, units binary"
MESSAGE = pa.schema(
    {
        "bucket": pa.int64(),
        "block": pa.int64(),
        "postings": pa.binary(),
        "units": pa.binary(),
    }
)

PostingsBuilder = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, np.ndarray]]
PostingsReader = Callable[[pa.Table, np.ndarray], pa.Table]


class ButterflyRouter(NamedTuple):
    """Butterfly network router. A bucket id has ``n_hops`` digits, and each hop sets one digit from the token."""

    fan_out: int
    n_hops: int

    @classmethod
    def over(cls, n_buckets: int) -> ButterflyRouter:
        """Create a router that reaches at least ``n_buckets`` buckets in the fewest hops."""
        n_hops = next(hops for hops in count(1) if MOST_FAN_OUT**hops >= n_buckets)
        return cls(math.ceil(n_buckets ** (1 / n_hops)), n_hops)

    @property
    def n_buckets(self) -> int:
        """Number of buckets per layer."""
        return self.fan_out**self.n_hops

    def entrance(self, block: int) -> int:
        """Return the starting bucket for a block's requests."""
        return int(mix64(np.array([block], np.uint64))[0]) % self.n_buckets

    def onward(self, bucket: int, hop: int, tokens: np.ndarray) -> np.ndarray:
        """Return each token's destination bucket for this hop."""
        stride = self.fan_out**hop
        base_bucket = bucket - bucket // stride % self.fan_out * stride
        return (base_bucket + tokens // stride % self.fan_out * stride).astype(
            np.min_scalar_type(self.n_buckets)
        )

    def relay(self, bucket: int, hop: int) -> int:
        """Return the id of the relay that forwards a bucket's requests on this hop."""
        return FIRST_RELAY + hop * self.n_buckets + bucket


def create_postings(tokens: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Create a postings array from tokens and their row indices in the units table."""
    postings = np.zeros(len(tokens), POSTING)
    postings["token"], postings["unit"] = tokens, units
    return postings


def find_shared_postings(
    texts_df: DataFrame,
    builder: PostingsBuilder,
    reader: PostingsReader,
    schema: str,
    n_postings: float,
    *,
    ranked: bool = False,
) -> DataFrame:
    """Build postings for ``(document, text)`` rows and pass those with shared tokens to ``reader``.

    ``builder(batch)`` returns a table of units and their postings, ordered by unit.
    ``reader(units, postings)`` receives a block's units, with a globally unique id in ``unit``, and those
    of its postings whose token has a ``holders`` count of at least two. It returns rows matching ``schema``.

    By default, every posting counts toward ``holders``. If ``ranked`` is set, ranks must increase with
    ``doc_id``, a token's postings of the same rank count once per block, and ``first_unit`` identifies the
    token's first unit with the lowest rank.
    ``n_postings`` is an estimate used to size the buckets; it does not affect the result.
    """
    routes = ButterflyRouter.over(
        compute_task_count(
            texts_df.sparkSession, n_postings, LEAST_BUCKET_POSTINGS, BUCKET_POSTINGS
        )
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 36
        for units, postings in _combine_into_blocks(
            map(builder, split_batches(batches))
        ):
            yield from _build_requests(
                block, units, postings, routes, ranked
            ).to_batches()
            block += len(units)

    def read_block(messages: pa.Table) -> pa.Table:
        result = reader(*_assemble_resolved_block(messages)).cast(arrow_schema)
        release_memory()
        return result

    # Sort so that a retried task builds the same blocks and its output is consistent with the lost attempt's.
    sorted_df = texts_df.sortWithinPartitions(
        col("document.doc_id").asc_nulls_last(), "document.text_hash"
    )
    messages = sorted_df.mapInArrow(emit_requests, MESSAGE_COLUMNS)
    for hop in range(1, routes.n_hops):
        messages = _shuffle_messages(
            messages, "bucket", _relay_requests, routes, hop, ranked
        )
    messages = _shuffle_messages(messages, "bucket", _resolve_requests, ranked)
    for hop in reversed(range(1, routes.n_hops)):
        messages = _shuffle_messages(
            messages, "block", _relay_responses, routes.relay(0, hop)
        )
    return messages.groupBy("block").applyInArrow(read_block, schema)


def _shuffle_messages(
    messages: DataFrame, group_key: str, handler: Callable[..., pa.Table], *args: object
) -> DataFrame:
    return messages.groupBy(group_key).applyInArrow(
        lambda group: handler(group, *args), MESSAGE_COLUMNS
    )


def _combine_into_blocks(
    batches: Iterable[tuple[pa.RecordBatch, np.ndarray]],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    unit_batches, posting_arrays = [], []
    for units, postings in batches:
        if len(units):
            postings["unit"] += sum(map(len, unit_batches))
            unit_batches.append(units)
            posting_arrays.append(postings)
        if (
            sum(map(len, posting_arrays)) >= BLOCK_POSTINGS
            or sum(map(len, unit_batches)) >= BLOCK_UNITS
        ):
            yield pa.Table.from_batches(unit_batches), np.concatenate(posting_arrays)
            unit_batches, posting_arrays = [], []
    if unit_batches:
        yield pa.Table.from_batches(unit_batches), np.concatenate(posting_arrays)


def _build_requests(
    block: int,
    units: pa.Table,
    postings: np.ndarray,
    routes: ButterflyRouter,
    ranked: bool,
) -> pa.Table:
    """Build one request per token from its first posting. The other postings and the units go to a dedicated bucket."""
    order = np.argsort(postings["token"], kind="stable")
    is_new_token = run_start_mask(postings["token"][order])
    is_counted = (
        is_new_token | run_start_mask(postings["rank"][order])
        if ranked
        else np.ones(len(order), bool)
    )
    postings["holders"][order[is_new_token]] = np.bincount(
        np.cumsum(is_new_token)[is_counted] - 1
    )
    is_request = postings["holders"] > 0
    requests = postings.compress(is_request)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, units.schema) as writer:
        writer.write_table(units.combine_chunks())
    buckets = routes.onward(routes.entrance(block), 0, requests["token"])
    return _encode_requests(
        block,
        requests,
        buckets,
        postings.compress(~is_request),
        sink.getvalue().to_pybytes(),
    )


def _relay_requests(
    messages: pa.Table, routes: ButterflyRouter, hop: int, ranked: bool
) -> pa.Table:
    """Merge incoming requests into one per token. The originals stay pending, with their sender ids in ``units``."""
    if messages["units"][0].is_valid:
        return messages
    bucket = messages["bucket"][0].as_py()
    relay_id, (incoming, sender_ids) = routes.relay(bucket, hop), _decode_requests(
        messages
    )
    first_units = _resolve_first_units(incoming, sender_ids)
    order = (
        np.lexsort((first_units, incoming["rank"], incoming["token"]))
        if ranked
        else np.argsort(incoming["token"])
    )
    starts = np.flatnonzero(run_start_mask(incoming["token"][order]))
    first_idx = order[starts]
    requests = create_postings(incoming["token"][first_idx], np.zeros_like(first_idx))
    requests["holders"] = np.add.reduceat(incoming["holders"][order], starts)
    if ranked:
        requests["rank"], requests["first_unit"] = (
            incoming["rank"][first_idx],
            first_units[first_idx] - relay_id,
        )
    incoming[["rank", "holders", "first_unit"]] = 0
    buckets = routes.onward(bucket, hop, requests["token"])
    return _encode_requests(
        relay_id,
        requests,
        buckets,
        incoming,
        zstandard.compress(sender_ids.tobytes(), 1),
    )


def _resolve_requests(messages: pa.Table, ranked: bool) -> pa.Table:
    if messages["units"][0].is_valid:
        return messages
    requests, sender_ids = _decode_requests(messages)
    _, token_idx = np.unique(requests["token"], return_inverse=True)
    token_counts = np.bincount(token_idx, requests["holders"])[token_idx]
    is_shared = token_counts > 1
    responses = requests.compress(is_shared)
    sender_ids = sender_ids[is_shared]
    token_idx = token_idx[is_shared]
    responses["holders"] = token_counts[is_shared]
    if ranked:
        first_units = _resolve_first_units(responses, sender_ids)
        order = np.lexsort((first_units, responses["rank"], token_idx))
        is_new_token = run_start_mask(token_idx[order])
        responses["first_unit"][order] = first_units[order[is_new_token]][
            np.cumsum(is_new_token) - 1
        ]
        responses["rank"] = 0
    return _encode_responses(responses, sender_ids)


def _relay_responses(messages: pa.Table, first_relay: int) -> pa.Table:
    """Route a relay's responses back to the request senders. Postings pending at earlier hops pass through."""
    if messages["block"][0].as_py() < first_relay:
        return messages
    pending, sender_ids, responses = _decode_responses(messages)
    has_response = np.isin(pending["token"], responses["token"])
    sender_ids = np.frombuffer(zstandard.decompress(sender_ids), np.int64)
    return _encode_responses(
        _apply_responses(pending.compress(has_response), responses),
        sender_ids[has_response],
    )


def _assemble_resolved_block(messages: pa.Table) -> tuple[pa.Table, np.ndarray]:
    pending, units, responses = _decode_responses(messages)
    resolved = _apply_responses(
        pending.compress(np.isin(pending["token"], responses["token"])), responses
    )
    units = pa.ipc.open_stream(units).read_all()
    unit_ids = pa.array(messages["block"][0].as_py() + np.arange(len(units)))
    return units.append_column("unit", unit_ids), np.concatenate([responses, resolved])


def _encode_requests(
    sender_id: int,
    requests: np.ndarray,
    buckets: np.ndarray,
    pending: np.ndarray,
    units: bytes,
) -> pa.Table:
    rows = [
        {"bucket": bucket, "block": sender_id, "postings": payload}
        for bucket, payload in _partition_postings(requests, buckets)
    ]
    state_row = {
        "bucket": -1 - sender_id,
        "block": sender_id,
        "postings": _compress_postings(pending),
        "units": units,
    }
    return pa.Table.from_pylist([*rows, state_row], MESSAGE)


def _decode_requests(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's requests and the sender id of each."""
    arrays = [
        _decompress_postings(payload) for payload in messages["postings"].to_pylist()
    ]
    return np.concatenate(arrays), np.repeat(
        messages["block"].to_numpy(), [len(array) for array in arrays]
    )


def _resolve_first_units(requests: np.ndarray, sender_ids: np.ndarray) -> np.ndarray:
    """Return absolute ``first_unit`` ids. Requests store offsets from their own unit, so a block's are 0 and compress away."""
    return sender_ids + requests["unit"] + requests["first_unit"]


def _encode_responses(responses: np.ndarray, sender_ids: np.ndarray) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {"block": sender_id, "postings": payload}
            for sender_id, payload in _partition_postings(responses, sender_ids)
        ],
        MESSAGE,
    )


def _decode_responses(messages: pa.Table) -> tuple[np.ndarray, bytes, np.ndarray]:
    """Return a block's or relay's pending postings, serialized units, and responses sorted by token."""
    rows = messages.to_pylist()
    (state_row,) = (row for row in rows if row["units"])
    responses = np.concatenate(
        [
            np.zeros(0, POSTING),
            *(
                _decompress_postings(row["postings"])
                for row in rows
                if row is not state_row
            ),
        ]
    )
    return (
        _decompress_postings(state_row["postings"]),
        state_row["units"],
        responses.take(np.argsort(responses["token"])),
    )


def _apply_responses(postings: np.ndarray, responses: np.ndarray) -> np.ndarray:
    match_idx = np.searchsorted(responses["token"], postings["token"])
    postings["holders"], postings["first_unit"] = (
        responses["holders"][match_idx],
        responses["first_unit"][match_idx],
    )
    return postings


def _partition_postings(
    postings: np.ndarray, partition_keys: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(partition_keys, kind="stable")
    partition_keys = partition_keys[order]
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(partition_keys)), len(order)]
    ):
        yield int(partition_keys[start]), _compress_postings(
            postings.take(order[start:stop])
        )


def _compress_postings(postings: np.ndarray) -> bytes:
    """Transpose postings into byte planes and compress them, so unused fields and high bytes compress away."""
    return zstandard.compress(
        postings.view(np.uint8).reshape(-1, POSTING.itemsize).T.tobytes(), 1
    )


def _decompress_postings(payload: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        POSTING.itemsize, -1
    )
    return byte_planes.T.flatten().view(POSTING)


register_module_by_value(__name__)
