"""T-occurrence search using DivideSkip (Li, Lu and Lu, ICDE 2008) over the sets within a single task."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from quadrille.llm.arrays import run_start_mask, lengths_to_segment_ids, expand_ranges
from quadrille.runtime import register_module_by_value

# Cost of one binary search step relative to a heap operation. It is low because probes are vectorized.
PROBE_COST = 0.002
INITIAL_PROBES = 16


class InvertedIndex:
    """Maps each token to a posting list: the sorted ids of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray) -> None:
        """Build the index from a flat array of each set's distinct ``tokens`` and the sets' ``lengths``."""
        self._n_sets = len(lengths)
        self._tokens, list_ids, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._entries = np.sort(
            list_ids * self._n_sets + lengths_to_segment_ids(lengths)
        )

    def search(
        self, query: np.ndarray, eligible: np.ndarray, min_overlap: np.ndarray
    ) -> np.ndarray:
        """Return the ids ``s`` of sets with ``eligible[s]`` and at least ``min_overlap[s] >= 1`` query tokens."""
        list_ids = np.searchsorted(self._tokens, query)
        list_ids = list_ids[self._tokens.take(list_ids, mode="clip") == query]
        threshold = int(min_overlap.min(where=eligible, initial=len(list_ids) + 1))
        if len(list_ids) < threshold:
            return np.zeros(0, np.int64)
        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        n_long = min(
            threshold - 1,
            int(threshold / (PROBE_COST * math.log2(self._lengths[list_ids[-1]]) + 1)),
        )
        short_list_ids, long_list_ids = np.split(list_ids, [len(list_ids) - n_long])
        candidates = list(
            merge_skip(self._read(short_list_ids, eligible), threshold - n_long)
        )
        set_ids, counts = np.array(candidates, np.int64).reshape(-1, 2).T
        return self._probe(long_list_ids, set_ids, min_overlap[set_ids] - counts)

    def _read(self, list_ids: np.ndarray, eligible: np.ndarray) -> list[list[int]]:
        entry_list_ids, set_ids = np.divmod(
            self._entries[
                expand_ranges(self._starts[list_ids], self._lengths[list_ids])
            ],
            self._n_sets,
        )
        list_starts = np.flatnonzero(
            run_start_mask(entry_list_ids[eligible[set_ids]])
        ).tolist()
        set_ids = set_ids[eligible[set_ids]].tolist()
        return [
            set_ids[start:stop]
            for start, stop in pairwise([*list_starts, len(set_ids)])
        ]

    def _probe(
        self, list_ids: np.ndarray, set_ids: np.ndarray, n_needed: np.ndarray
    ) -> np.ndarray:
        """Probe posting lists in growing batches, pruning sets that can no longer reach their required overlap."""
        batch_size = INITIAL_PROBES
        while True:
            is_viable = n_needed <= len(list_ids)
            set_ids = set_ids[is_viable]
            n_needed = n_needed[is_viable]
            if not (n_needed > 0).any():
                return set_ids
            keys = list_ids[:batch_size, None] * self._n_sets + set_ids
            n_needed -= (
                self._entries.take(np.searchsorted(self._entries, keys), mode="clip")
                == keys
            ).sum(0)
            list_ids = list_ids[batch_size:]
            batch_size = 4 * batch_size


def merge_skip(
    posting_lists: list[list[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for values that occur in at least ``threshold`` of the ascending, non-empty lists."""
    heap = [(values[0], list_id, 0) for list_id, values in enumerate(posting_lists)]
    heapify(heap)
    while len(heap) >= threshold:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield value, len(popped)
            target = value + 1
        else:
            # Skip values below the head of the next list, since they occur in fewer than `threshold` lists.
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, position in popped:
            position = bisect_left(posting_lists[list_id], target, position)
            if position < len(posting_lists[list_id]):
                heappush(heap, (posting_lists[list_id][position], list_id, position))


register_module_by_value(__name__)
