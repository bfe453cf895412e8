"""Detect benchmark contamination in documents, including reordered or interrupted passages.

A seed is an n-gram of ``min_match_length`` tokens. Documents are scanned once for seeds that pass
a fixed-size Bloom filter. Only those seeds are shuffled and joined with the benchmark seeds, which
avoids broadcasting or shuffling the documents and benchmark themselves.
"""

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickbars.llm.batches import (
    SMALL_CHUNK_BYTES,
    add_computed_columns,
    as_lists,
    broadcast_with_code,
    sanitize_text,
)
from tickbars.llm.hot_keys import HotKeys
from tickbars.llm.string_tiling import Tile, greedy_string_tiling
from tickbars.llm.words import WordCache, Words, hash_windows
from tickbars.sources.scratch import materialize_for_join, materialize

# Each Kana or Han character is a separate token, since those scripts do not use spaces.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_TOKEN_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_BLOOM_INDEX_BITS = 20
_SEEDS_SCHEMA = "seeds array<struct<seed: long, place: long>>"
_TILES_TYPE = pa.list_(pa.struct({name: pa.int64() for name in Tile._fields}))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match_length: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Find documents (``doc_id, text``) that overlap benchmark items (``item_id, text``).

    Returns ``doc_id, text_hash, item_id, coverage, tiles``, one row per distinct document and
    item. Tokens are case-insensitive alphanumeric sequences. ``tiles`` lists the matches of at
    least ``min_match_length`` tokens found by greedy string tiling, longest first, with their
    token positions. ``coverage`` is the fraction of the item's tokens that they cover; only
    pairs that reach ``min_coverage`` are returned.

    Null or empty texts and items shorter than ``min_match_length`` tokens never match.
    Null ids are allowed, and ``text_hash`` distinguishes documents that share an id.
    """
    if not 0 < min_coverage <= 1 or min_match_length < 1:
        raise ValueError(
            "The coverage must lie in (0, 1] and a match be at least one token long"
        )
    items = materialize(_tokenize_items(benchmark, min_match_length))
    item_seeds = materialize(_extract_item_seeds(items, min_match_length, min_coverage))
    doc_seeds = materialize(
        _extract_doc_seeds(docs, _build_bloom_filter(item_seeds), min_match_length)
    )

    probes = item_seeds.where("is_probe").select("seed", "item")
    probe_hits = HotKeys.of(doc_seeds, "seed").join(doc_seeds, probes)
    candidate_pairs = materialize(probe_hits.select("doc", "item").distinct())
    hot_items = HotKeys.of(candidate_pairs, "item")
    shared_seeds = hot_items.join(candidate_pairs, item_seeds).join(
        doc_seeds, ["doc", "seed"]
    )
    shared_seeds = shared_seeds.groupBy("doc", "item").agg(
        F.collect_list(F.struct("place", "places")).alias("shared")
    )
    tiled = hot_items.join(shared_seeds, items.drop("seeds")).select(
        "doc.*",
        "item_id",
        F.size("tokens").alias("size"),
        _tiles_column(min_match_length).alias("tiles"),
    )
    coverage = F.expr("aggregate(tiles, 0L, (sum, tile) -> sum + tile.length) / size")
    overlaps = (
        materialize(tiled)
        .withColumn("coverage", coverage)
        .where(coverage >= min_coverage)
    )
    return overlaps.select("doc_id", "text_hash", "item_id", "coverage", "tiles")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, coverage`` for every input row.

    ``n_items`` counts the overlaps reported by ``find_overlaps``. ``item_id`` is the item with the
    highest coverage, with ties broken by smallest id. Clean rows have a null item and coverage 0.
    """
    best_match = F.min(F.struct(-F.col("coverage"), "item_id", "coverage")).alias(
        "best"
    )
    overlaps = find_overlaps(docs, benchmark, **options)
    by_doc = overlaps.groupBy(F.struct("doc_id", "text_hash").alias("doc"))
    flagged = docs.select(_doc_key()).join(
        by_doc.agg(F.count("*").alias("n"), best_match), "doc", "left"
    )
    return flagged.selectExpr(
        "doc.doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0D) AS coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows matched by ``find_overlaps``, preserving all input columns."""
    overlaps = find_overlaps(docs, benchmark, **options)
    contaminated = materialize_for_join(
        overlaps.select(F.struct("doc_id", "text_hash").alias("doc")).distinct()
    )
    return docs.join(contaminated, _doc_key() == contaminated["doc"], "anti")


def _doc_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def _tokenize_items(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``item_id, tokens, seeds`` per distinct item, with the surrogate key ``item``."""

    def tokenize(texts: pa.Array) -> list:
        tokens, offsets = _tokens(texts, WordCache())
        seeds = hash_windows(tokens, ngram_size)
        seeds_by_text = _group_seeds_by_text(
            seeds, np.arange(len(seeds)), offsets, ngram_size
        )
        return [as_lists(tokens.view(np.int64), offsets), seeds_by_text]

    distinct_items = benchmark.select("item_id", "text").distinct()
    added_schema = f"tokens array<long>, {_SEEDS_SCHEMA}"
    items = add_computed_columns(
        distinct_items, sanitize_text("text"), added_schema, tokenize, drop=["text"]
    )
    return items.withColumn("item", F.monotonically_increasing_id())


def _extract_item_seeds(
    items: DataFrame, ngram_size: int, min_coverage: float
) -> DataFrame:
    """Return ``item, seed, is_probe`` and ``place``, the seed's first position in the item.

    Many items share boilerplate such as instructions, which would pair each of them with every
    document containing it. An item's most frequent seeds are therefore not used as probes,
    provided that their combined coverage stays below ``min_coverage``.
    """
    seeds = items.select("item", F.inline("seeds"))
    by_item = seeds.join(
        materialize_for_join(seeds.groupBy("seed").count()), "seed"
    ).groupBy("item")
    seed_lists = by_item.agg(
        F.expr("sort_array(collect_list(struct(place, seed, count))) AS seeds")
    )
    seed_lists = seed_lists.withColumn("counts", F.col("seeds.count"))
    covering_counts = f"slice(counts, greatest(token - {ngram_size - 1}, 1), least(token, {ngram_size}))"
    n_tokens = f"(size(counts) + {ngram_size - 1})"
    max_counts = (
        f"transform(sequence(1, {n_tokens}), token -> array_max({covering_counts}))"
    )
    min_tokens = f"int(greatest(floor({n_tokens} * {min_coverage}), 1))"
    with_cutoff = seed_lists.withColumn(
        "bound", F.expr(f"sort_array({max_counts}, false)[{min_tokens} - 1]")
    )
    exploded = with_cutoff.select("item", "bound", F.inline("seeds"))
    by_seed = exploded.groupBy("item", "seed", F.expr("count <= bound AS is_probe"))
    return by_seed.agg(F.min("place").alias("place"))


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build an 8 MB blocked Bloom filter. As it fills, more false positives reach the join."""

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["seed"].to_numpy().view(np.uint64)
            yield pa.record_batch(
                {
                    "block": _bloom_block_index(seeds),
                    "bits": _bloom_bit_mask(seeds).view(np.int64),
                }
            )

    masks = item_seeds.select("seed").mapInArrow(compute_masks, "block long, bits long")
    blocks, bits = masks.groupBy("block").agg(F.bit_or("bits")).toArrow().columns
    bloom_filter = np.zeros(1 << _BLOOM_INDEX_BITS, np.uint64)
    bloom_filter[blocks.to_numpy()] = bits.to_numpy().view(np.uint64)
    return bloom_filter


def _extract_doc_seeds(
    docs: DataFrame, bloom_filter: np.ndarray, ngram_size: int
) -> DataFrame:
    """Return ``doc, seed, places`` for the seeds that pass the Bloom filter."""
    broadcast = broadcast_with_code(docs.sparkSession, (bloom_filter, WordCache()))

    def extract_seeds(texts: pa.Array) -> list:
        blocks, cache = broadcast.value
        tokens, offsets = _tokens(texts, cache)
        seeds = hash_windows(tokens, ngram_size)
        block_bits = blocks[_bloom_block_index(seeds)]
        positions = np.flatnonzero(block_bits)
        positions = positions[
            _bloom_bit_mask(seeds[positions]) & ~block_bits[positions] == 0
        ]
        return [_group_seeds_by_text(seeds, positions, offsets, ngram_size)]

    keyed_docs = docs.select(_doc_key(), "text")
    with_seeds = add_computed_columns(
        keyed_docs,
        sanitize_text("text"),
        _SEEDS_SCHEMA,
        extract_seeds,
        ["text"],
        SMALL_CHUNK_BYTES,
    )
    by_seed = with_seeds.select("doc", F.inline("seeds")).groupBy("doc", "seed")
    return by_seed.agg(F.collect_set("place").alias("places"))


def _tokens(texts: pa.Array, cache: WordCache) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offset into it."""

    def hash_tokens(word: str) -> bytes:
        tokens = _TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", word).casefold())
        return b"".join([xxhash.xxh3_64_digest(token.encode()) for token in tokens])

    words = Words.split(texts)
    return words.replace(
        cache.look_up(words.distinct, lambda misses: list(map(hash_tokens, misses))),
        "u8",
    )


def _group_seeds_by_text(
    seeds: np.ndarray, positions: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> pa.ListArray:
    """Group the seeds at ``positions`` by text, dropping any that cross a text boundary."""
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + ngram_size <= offsets[text_indices + 1]
    positions = positions[in_bounds]
    text_indices = text_indices[in_bounds]
    columns = [seeds[positions].view(np.int64), positions - offsets[text_indices]]
    seed_structs = pa.StructArray.from_arrays(columns, ["seed", "place"])
    return as_lists(seed_structs, np.searchsorted(positions, offsets))


def _bloom_block_index(seeds: np.ndarray) -> np.ndarray:
    return (seeds >> 64 - _BLOOM_INDEX_BITS).view(np.int64)


def _bloom_bit_mask(seeds: np.ndarray) -> np.ndarray:
    bits = [np.uint64(1) << (seeds >> shift & 63) for shift in (8, 14, 20, 26)]
    return np.bitwise_or.reduce(bits)


def _tiles_column(ngram_size: int) -> Column:
    """Return a column that computes tiles from the ``tokens`` and ``shared`` columns."""

    @F.arrow_udf(from_arrow_type(_TILES_TYPE))
    def tiling_udf(items: pa.Array, shared_seeds: pa.Array) -> pa.Array:
        pairs = zip(items.to_pylist(), shared_seeds.to_pylist())
        return pa.array(
            [_compute_tiles(item, seeds, ngram_size) for item, seeds in pairs],
            _TILES_TYPE,
        )

    return tiling_udf("tokens", "shared")


def _compute_tiles(
    item_tokens: list[int], shared_seeds: list[dict], ngram_size: int
) -> list[tuple[int, int, int]]:
    """Run greedy string tiling on an item and the document spans covered by shared seeds.

    Every tile consists of shared seeds, so the rest of the document cannot change the result.
    """
    doc_tokens = {
        position + offset: item_tokens[seed["place"] + offset]
        for seed in shared_seeds
        for position in seed["places"]
        for offset in range(ngram_size)
    }
    positions = sorted({*doc_tokens, *(position + 1 for position in doc_tokens)})
    tiles = greedy_string_tiling(
        item_tokens, [doc_tokens.get(position) for position in positions], ngram_size
    )
    return [(tile.item_start, positions[tile.doc_start], tile.length) for tile in tiles]
