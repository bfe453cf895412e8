"""Similarity search over unit vectors using collision-counting LSH (Huang et al., 2015)."""

import math
from dataclasses import dataclass

import numpy as np

# Half-width of the query window, as a multiple of the maximum distance between matching vectors.
_WINDOW = 1.4
_MAX_BATCH_ELEMENTS = 1 << 21


@dataclass(frozen=True)
class CollisionIndex:
    """LSH parameters for bucketing and comparing vectors, seeded so that all tasks agree.

    In each of ``n_tables`` hash tables, the signs of ``cell_bits`` projections assign a vector to
    a cell. Within a cell, two vectors collide on a random projection if their values are within
    ``half_width``. A candidate pair collides on at least ``least_collisions`` of ``n_lines``.
    """

    cell_bits: int
    n_tables: int
    n_lines: int
    half_width: float
    least_collisions: int
    seed: int

    @classmethod
    def calibrated(
        cls, threshold: float, recall: float, n_cells: float, n_lines: int, seed: int
    ) -> "CollisionIndex":
        """Return the cheapest index that achieves ``recall`` for pairs exactly at the threshold.

        The false-negative budget is split evenly between bucketing and collision counting.
        More similar pairs have higher recall.
        """
        miss_rate = (1 - recall) / 2
        cell_bits = math.ceil(math.log2(max(n_cells, 1)))
        p_same_cell = (1 - math.acos(threshold) / math.pi) ** cell_bits
        n_tables = (
            math.ceil(math.log(miss_rate) / math.log1p(-p_same_cell))
            if p_same_cell < 1
            else 1
        )

        half_width = _WINDOW * math.sqrt(2 - 2 * threshold)
        min_collisions = _binomial_quantile(
            n_lines, math.erf(_WINDOW / math.sqrt(2)), miss_rate
        )
        return cls(cell_bits, n_tables, n_lines, half_width, min_collisions, seed)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector in each hash table."""
        normals = self._directions(
            unit_vectors.shape[1], self.n_tables * self.cell_bits, stream=0
        )
        signs = (unit_vectors @ normals > 0).reshape(
            len(unit_vectors), self.n_tables, self.cell_bits
        )
        return signs @ (1 << np.arange(self.cell_bits))

    def collides(self, queries: np.ndarray, indexed: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the (query, indexed) pairs with enough collisions.

        The counters are bit-sliced, one bitset per binary digit, so each operation updates 64
        pairs. They start at an offset such that ``least_collisions`` increments set the top bit.
        """
        directions = self._directions(queries.shape[1], self.n_lines, stream=1).T
        top_bit = self.n_lines.bit_length()
        offset = (1 << top_bit) - self.least_collisions
        zeros = _allocate_bitsets(len(queries), len(indexed))
        bit_planes = [
            ~zeros if offset >> bit & 1 else zeros.copy() for bit in range(top_bit + 1)
        ]
        for centres, projections in zip(directions @ queries.T, directions @ indexed.T):
            carry = self._in_windows(centres, projections)
            for plane in bit_planes:
                plane ^= carry
                carry &= ~plane
        return np.unpackbits(
            bit_planes[top_bit].view(np.uint8), 1, len(indexed), "little"
        ).view(bool)

    def _in_windows(self, centres: np.ndarray, projections: np.ndarray) -> np.ndarray:
        """Return one bitset per centre, marking the projected values inside its window."""
        order = np.argsort(projections)
        prefix_bitsets = _allocate_bitsets(len(order) + 1, len(order))
        prefix_bitsets[np.arange(len(order)) + 1, order >> 6] = 1 << (order & 63)
        np.bitwise_or.accumulate(prefix_bitsets, out=prefix_bitsets)
        starts, ends = projections[order].searchsorted(
            [centres - self.half_width, centres + self.half_width]
        )
        return prefix_bitsets.take(ends, 0) ^ prefix_bitsets.take(starts, 0)

    def _directions(self, dimension: int, count: int, stream: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream]).standard_normal(
            (dimension, count)
        )


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors of equal dimension in double precision, avoiding overflow."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cosine_similarities(
    unit_vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each row pair ``a[i], b[i]``, in batches."""
    similarities = np.empty(len(a))
    batch_size = max(_MAX_BATCH_ELEMENTS // unit_vectors.shape[1], 1)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        similarities[batch] = np.einsum(
            "ij,ij->i", unit_vectors[a[batch]], unit_vectors[b[batch]]
        )
    return similarities


def _allocate_bitsets(count: int, n_bits: int) -> np.ndarray:
    return np.zeros((count, n_bits // 64 + 1), "<i8")


def _binomial_quantile(n: int, p: float, quantile: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= quantile`` for ``X ~ Binomial(n, p)``."""
    pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
    return int(np.searchsorted(np.cumsum(pmf), quantile, "right"))
