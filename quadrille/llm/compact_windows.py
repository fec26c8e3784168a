"""Compute MinHash signatures for all passages of a text, in time that does not grow with passage length.

A compact window (Feng and Deng, SIGMOD 2021) is a node of the Cartesian tree over a text's token hashes:
every passage that lies within its range and contains its center takes its MinHash from the center token.
Only windows long enough to contain a passage are built, about two per passage length of text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quadrille.llm.arrays import run_start_mask, mix64
from quadrille.runtime import register_module_by_value

# The low bits of a key store a hashed position, which breaks ties and keeps trees shallow for periodic text.
POSITION_MASK = (1 << 30) - 1
HASH_MULTIPLIER = 0x278DDE6D
INVERSE_HASH_MULTIPLIER = pow(HASH_MULTIPLIER, -1, POSITION_MASK + 1)


class SignatureRuns(NamedTuple):
    """Half-open position ranges, each with the signature shared by all passages that start in it."""

    starts: np.ndarray
    stops: np.ndarray
    signatures: np.ndarray


def find_compact_windows(
    hashes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(lefts, centers, rights)`` for windows of at least ``min_length`` tokens, sorted by center.

    The input half-open ranges, one per text in ascending order, are the tree roots. All trees are built
    together, level by level, by splitting each range at its minimum hash.
    """
    keys = np.zeros(len(hashes) + 1, np.uint64)
    keys[:-1] = (hashes | POSITION_MASK) ^ (
        np.arange(len(hashes), dtype=np.uint64) * HASH_MULTIPLIER & POSITION_MASK
    )
    levels = [np.zeros((3, 0), np.int64)]
    spans = np.column_stack([lefts, rights])
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= min_length]):
        min_keys = np.minimum.reduceat(keys[: spans[-1, 1] + 1], spans.ravel())[::2]
        centers = (~min_keys * INVERSE_HASH_MULTIPLIER & POSITION_MASK).astype(np.int64)
        levels.append(np.stack([spans[:, 0], centers, spans[:, 1]]))
        spans = np.column_stack(
            [spans[:, 0], centers, centers + 1, spans[:, 1]]
        ).reshape(-1, 2)
    windows = np.concatenate(levels, axis=1)
    return tuple(windows[:, np.argsort(windows[1])])


def compute_signature_runs(
    tokens: np.ndarray,
    lefts: np.ndarray,
    rights: np.ndarray,
    length: int,
    seeds: np.ndarray,
) -> SignatureRuns:
    """Group passages of ``length`` tokens into runs by MinHash signature, using one hash function per seed.

    The windows of each hash function partition the passage start positions into intervals. Intersecting
    these intervals gives the runs of start positions that share a MinHash under every function.
    """
    seed_runs = []
    for seed in seeds:
        hashes = mix64(tokens + seed)
        left, center, right = find_compact_windows(hashes, lefts, rights, length)
        first_start = np.maximum(left, center - length + 1)
        last_start = np.minimum(center, right - length)
        seed_runs.append(
            SignatureRuns(first_start, last_start + 1, mix64(hashes[center]))
        )
    starts = np.sort(np.concatenate([runs.starts for runs in seed_runs]))
    starts = starts[run_start_mask(starts)]
    run_indices = [
        np.searchsorted(runs.starts, starts, "right") - 1 for runs in seed_runs
    ]
    stops = np.min(
        [runs.stops[idx] for runs, idx in zip(seed_runs, run_indices)], axis=0
    )
    return SignatureRuns(
        starts,
        stops,
        np.sum(
            [runs.signatures[idx] for runs, idx in zip(seed_runs, run_indices)], axis=0
        ),
    )


register_module_by_value(__name__)
