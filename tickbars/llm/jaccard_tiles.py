"""Per-task processing of a single tile of the Jaccard similarity join.

A tile has one row per set: ``label, size, shingles`` and the ``is_indexed`` and ``is_probe`` flags,
which may both be true. Each probe is matched against the indexed sets that precede it.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tickbars.llm.divide_skip import InvertedIndex

PAIR_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)


def find_connecting_links(rows: pa.Table, similarity: Fraction) -> pa.Table:
    """Return edges ``a, b`` linking the labels of similar sets, skipping already connected sets."""
    tile = _Tile(rows, similarity)
    labels = tile.labels.copy()
    for probe, candidates in tile.probes():
        candidate_mask = bytearray(labels[candidates] != labels[probe])
        for match, _ in tile.matches(probe, candidate_mask):
            min_label, max_label = sorted((labels[match], labels[probe]))
            labels[labels == max_label] = min_label
            np.frombuffer(candidate_mask, bool)[labels[candidates] == min_label] = False
    return pa.table({"a": tile.labels, "b": labels}).filter(tile.labels != labels)


def find_similar_pairs(rows: pa.Table, similarity: Fraction) -> pa.Table:
    """Return the labels and similarity of matches where the indexed set has the greater label."""
    tile = _Tile(rows, similarity)
    labels = tile.labels
    pairs = [
        {"doc_id": labels[probe], "other_id": labels[match], "jaccard": jaccard}
        for probe, candidates in tile.probes()
        for match, jaccard in tile.matches(
            probe, bytearray(labels[candidates] > labels[probe])
        )
    ]
    return pa.Table.from_pylist(pairs, PAIR_SCHEMA)


class _Tile:
    def __init__(self, rows: pa.Table, similarity: Fraction):
        rows = rows.sort_by([("is_indexed", "descending"), ("size", "ascending")])
        self.labels = rows["label"].to_numpy()
        self._sets = list(rows["shingles"].to_numpy())
        self._sizes = rows["size"].to_numpy()
        self._similarity = similarity
        self._n_indexed = np.count_nonzero(rows["is_indexed"])
        self._probes = np.flatnonzero(rows["is_probe"]) if self._n_indexed else []
        self._index = (
            InvertedIndex(self._sets[: self._n_indexed]) if len(self._probes) else None
        )

    def probes(self) -> Iterator[tuple[int, slice]]:
        """Yield each probe index with the slice of candidate sets to compare it against."""
        return (
            (probe, slice(min(probe, self._n_indexed)))
            for probe in self._probes
            if probe
        )

    def matches(
        self, probe: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, float]]:
        """Yield the index and Jaccard similarity of each candidate that meets the threshold."""
        if 1 not in candidate_mask:
            return
        is_indexed = probe < self._n_indexed
        postings = self._index.lists_of(self._sets[probe], least_length=1 + is_indexed)
        sizes = self._sizes[: len(candidate_mask)]
        size_sums, (numer, denom) = (
            sizes + self._sizes[probe],
            self._similarity.as_integer_ratio(),
        )
        min_overlaps = -(-size_sums * numer // (denom + numer))
        np.frombuffer(candidate_mask, bool)[
            min_overlaps > np.minimum(sizes, len(postings))
        ] = False
        if 1 in candidate_mask:
            for match, overlap in self._index.search(
                postings, min_overlaps, candidate_mask
            ):
                yield match, overlap / (size_sums[match] - overlap)
