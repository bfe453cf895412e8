"""T-occurrence search over a shard's inverted index using DivideSkip (Li, Lu and Lu, 2008)."""

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from tickbars.llm.words import concat_runs, offsets_to_run_ids

# Cost of a binary search relative to merging; the value reported in the paper for titles.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each shingle to a sorted posting list of the zero-based ids of sets containing it."""

    def __init__(self, sets: list[np.ndarray]):
        shingles, offsets = concat_runs(sets)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        set_ids = offsets_to_run_ids(offsets)[order]
        starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        self._n_sets = len(sets)
        self._shingles = shingles[starts]
        self._offsets = np.append(starts, len(shingles))
        self._lengths = np.diff(self._offsets)
        self._holders = memoryview(set_ids)
        self._entries = offsets_to_run_ids(self._offsets) * len(sets) + set_ids

    def lists_of(self, shingles: np.ndarray, least_length: int = 1) -> np.ndarray:
        """Return the ids of the shingles' posting lists, shortest list first."""
        positions = np.searchsorted(self._shingles, shingles).clip(
            max=len(self._shingles) - 1
        )
        list_ids = positions[self._shingles[positions] == shingles]
        list_ids = list_ids[self._lengths[list_ids] >= least_length]
        return list_ids[np.argsort(self._lengths[list_ids], kind="stable")]

    def search(
        self, list_ids: np.ndarray, min_overlaps: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(i, overlap)`` for each candidate set found in at least ``min_overlaps[i]`` lists.

        The short posting lists are merged, and sets that occur often enough in them are looked up
        in the long lists by binary search. The caller may clear entries of ``candidate_mask``
        during iteration to skip those sets for the rest of the merge.
        """
        min_count = int(min_overlaps[np.frombuffer(candidate_mask, bool)].min())
        max_length = self._lengths[list_ids[-1]]
        n_long = min(
            min_count - 1, int(min_count / (_PROBE_COST * log2(max_length) + 1))
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - n_long])
        base_keys = np.sort(long_lists) * self._n_sets
        for set_id, count in self._merge_skip(
            short_lists, min_count - n_long, candidate_mask
        ):
            if count + n_long < min_overlaps[set_id]:
                continue
            probe_keys = base_keys + set_id
            entries = self._entries.take(
                self._entries.searchsorted(probe_keys), mode="clip"
            )
            if (
                overlap := count + np.count_nonzero(entries == probe_keys)
            ) >= min_overlaps[set_id]:
                yield set_id, overlap

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for each candidate set found in at least ``min_count`` lists.

        No id below the ``min_count``-th smallest heap entry can qualify, so those ids are skipped.
        """
        set_ids = self._holders
        spans = zip(
            self._offsets[list_ids].tolist(), self._offsets[list_ids + 1].tolist()
        )
        heap = [(set_ids[start], start, end) for start, end in spans]
        heapify(heap)
        while len(heap) >= min_count:
            popped = [heappop(heap) for _ in range(min_count)]
            target = candidate_mask.find(1, popped[-1][0])
            if target == popped[0][0]:
                while heap and heap[0][0] == target:
                    popped.append(heappop(heap))
                yield target, len(popped)
                target = candidate_mask.find(1, target + 1)
            if target < 0:
                return
            for _, position, end in popped:
                if (position := bisect_left(set_ids, target, position, end)) < end:
                    heappush(heap, (set_ids[position], position, end))
