"""Greedy string tiling with Running Karp-Rabin matching (Wise, 1993)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    """A contiguous run of tokens common to two sequences."""

    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[int], doc: Sequence[int | None], min_len: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to length ``min_len``.

    Ties are broken by earliest position in the item, then in the document. ``None`` in the
    document represents tokens that never match.
    """
    item, doc = list(item), list(doc)
    tiles, max_len = [], min(len(item), len(doc))
    while length := _longest_match_length(item, doc, min_len, max_len):
        for item_start, doc_start in _find_matches(item, doc, length):
            item[item_start : item_start + length] = [None] * length
            doc[doc_start : doc_start + length] = [None] * length
            tiles.append(Tile(item_start, doc_start, length))
        max_len = length - 1
    return tiles


def _longest_match_length(item: list, doc: list, min_len: int, max_len: int) -> int:
    """Binary search for the longest unmarked match within the bounds. Return its length, or 0."""
    best_len, length = 0, max_len
    while min_len <= max_len:
        if next(_find_matches(item, doc, length), None):
            best_len, min_len = length, length + 1
        else:
            max_len = length - 1
        length = (min_len + max_len) // 2
    return best_len


def _find_matches(item: list, doc: list, length: int) -> Iterator[tuple[int, int]]:
    """Yield start offsets of matching windows, skipping tokens the caller marks while iterating."""
    item_hashes = list(_rolling_hashes(item, length))
    doc_starts: dict[int, list[int]] = {hash_value: [] for _, hash_value in item_hashes}
    for start, hash_value in _rolling_hashes(doc, length) if item_hashes else ():
        if hash_value in doc_starts:
            doc_starts[hash_value].append(start)
    for item_start, hash_value in item_hashes:
        if not doc_starts[hash_value] or None in (
            window := item[item_start : item_start + length]
        ):
            continue
        for doc_start in doc_starts[hash_value]:
            if doc[doc_start : doc_start + length] == window:
                yield item_start, doc_start
                break


def _rolling_hashes(tokens: list, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start offset and hash of every window that has no marked tokens."""
    base_power = pow(_BASE, length, _MODULUS)
    hash_value = run_length = 0
    for index, token in enumerate(tokens):
        if token is None:
            hash_value = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[index - length] * base_power if run_length > length else 0
        )
        hash_value = (hash_value * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= length:
            yield index - length + 1, hash_value
