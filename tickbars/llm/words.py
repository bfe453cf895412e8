"""Dictionary-encoded words of a chunk of texts, so each distinct word is processed once."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickbars.llm.batches import from_binary, lengths_to_offsets

# An odd 64-bit multiplier: 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace: space, and tab through carriage return."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        is_empty = pc.binary_length(words).to_numpy() == 0
        if is_empty.any():
            words = words.filter(~is_empty)
            offsets -= np.searchsorted(np.flatnonzero(is_empty), offsets)
        return cls.of(words, offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.codes
        ]

    def replace(self, encodings: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
        """Map each distinct word to its packed encoding; return values and per-text offsets."""
        values, word_offsets = from_binary(encodings.take(self.codes), dtype)
        return values, word_offsets[self.offsets]


class WordCache:
    """A bounded cache of packed encodings for short words.

    Frequent words tend to appear early, so a full cache evicts its newest entries.
    """

    LONGEST_WORD = 64

    def __init__(self, capacity: int = 300_000):
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def look_up(
        self, words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return the encodings of distinct words, passing only cache misses to ``encode``."""
        keys = words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        encodings = list(map(self._known.get, keys))
        miss_indices = [i for i, encoding in enumerate(encodings) if encoding is None]
        for i, encoding in zip(
            miss_indices, encode([keys[i].decode() for i in miss_indices])
        ):
            encodings[i] = encoding
            if len(keys[i]) <= self.LONGEST_WORD:
                self._known[keys[i]] = encoding
        n_to_evict = max(0, len(self._known) - self._capacity)
        for key in list(islice(reversed(self._known), n_to_evict)):
            del self._known[key]
        return pa.array(encodings, pa.binary())


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return combined


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_runs(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate one or more runs into flat values and offsets."""
    return np.concatenate(runs), lengths_to_offsets([len(run) for run in runs])
