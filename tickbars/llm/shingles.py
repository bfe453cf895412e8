"""Compute shingle sets and prefilter them to find candidates for a similarity join."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickbars.llm.batches import (
    as_binary,
    map_chunks,
    lengths_to_offsets,
    sum_segments,
    sanitize_text,
)
from tickbars.llm.words import Words, hash_windows, concat_runs
from tickbars.sources.scratch import materialize, materialized

_TEXT_BYTES_PER_BUCKET = 32 << 20
_MIN_BUCKETS = 64
_PREFILTER_MARGIN = Fraction(1, 4)
_NO_OWNER = 0

# A single pass emits two row types: one per document, and one per (chunk, shingle bucket) pair.
_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "owner": pa.int64(),
        "size": pa.int64(),
        "shared_nearby": pa.int64(),
        "bucket": pa.int32(),
        "keys": pa.binary(),
        "owners": pa.binary(),
    }
)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes in ascending order.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = Words.split(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = hash_windows(word_hashes, width).view(np.int64)
    return [
        (
            _sorted_unique(shingle_hashes[start : end - width + 1])
            if end - start >= width
            else hash_windows(word_hashes[start:end], end - start).view(np.int64)
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def digest_of(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest that identifies a shingle set."""
    return xxhash.xxh3_128_digest(shingles)


def prefilter_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id, digest, size`` per row and ``digest, first_id, is_suspect`` per shingle set.

    Only sets flagged ``is_suspect`` can be similar to a different set. This is a prefix filter:
    the prefix of a set of size ``n`` is the fraction ``s`` of its shingles with the lowest hashes.
    If two sets reach similarity ``t``, their prefixes share at least ``(s + t - 1) n`` shingles,
    so a set is pruned if fewer of its prefix shingles appear in other prefixes. Collisions between
    truncated hashes can only add false positives.

    A shingle that repeats within a chunk is known to be shared and is emitted once per chunk,
    however many documents contain it. The rest are packed into 12 bytes each and shuffled to their
    hash bucket.
    """
    prefix_ratio = min(1 - threshold + _PREFILTER_MARGIN, Fraction(1))
    texts_df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(_MIN_BUCKETS, n_bytes // _TEXT_BYTES_PER_BUCKET)

    def sketch(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            shingle_sets = compute_shingle_sets(chunk["text"], width)
            for columns in _sketch_chunk(
                chunk["doc_id"], shingle_sets, prefix_ratio, n_buckets
            ):
                tables = [_SKETCH_SCHEMA.empty_table(), pa.table(columns)]
                yield from pa.concat_tables(
                    tables, promote_options="default"
                ).to_batches()

    with materialized(
        map_chunks(texts_df, sketch, from_arrow_schema(_SKETCH_SCHEMA))
    ) as sketch_df:
        postings_df = sketch_df.where("bucket IS NOT NULL").select(
            "bucket", "keys", "owners"
        )
        buckets = postings_df.repartitionById(n_buckets, "bucket").groupBy("bucket")
        bucket_counts_df = buckets.applyInArrow(
            _count_shared_shingles, "owner long, shared long"
        )
        cross_chunk_df = bucket_counts_df.groupBy("owner").agg(
            F.sum("shared").alias("shared_afar")
        )
        doc_sets_df = sketch_df.where("bucket IS NULL")
        sets = doc_sets_df.where("doc_id IS NOT NULL AND size > 0").groupBy(
            "digest", "owner", "size"
        )
        sets = sets.agg(
            F.min("doc_id").alias("first_id"), F.max("shared_nearby").alias("nearby")
        )
        overlap = F.expr("nearby + coalesce(shared_afar, 0)")
        min_ratio = prefix_ratio + threshold - 1
        is_candidate = (
            overlap * min_ratio.denominator >= F.col("size") * min_ratio.numerator
        )
        sets = sets.join(cross_chunk_df, "owner", "left").withColumn(
            "is_suspect", is_candidate
        )
        return (
            materialize(doc_sets_df.select("doc_id", "digest", "size")),
            materialize(sets.select("digest", "first_id", "is_suspect")),
        )


def _sketch_chunk(
    doc_ids: pa.Array,
    shingle_sets: list[np.ndarray],
    prefix_ratio: Fraction,
    n_buckets: int,
) -> Iterator[dict]:
    digests = [digest_of(shingles) for shingles in shingle_sets]
    unique_sets = dict(zip(digests, shingle_sets))
    hashes, offsets = concat_runs(
        [s[: ceil(len(s) * prefix_ratio)] for s in unique_sets.values()]
    )
    owners = np.repeat(_owner_ids(list(unique_sets)), np.diff(offsets))
    order = np.argsort(hashes)
    is_repeated = np.empty(len(hashes), bool)
    is_repeated[order] = _is_duplicate(hashes[order])
    local_overlap = dict(zip(unique_sets, sum_segments(is_repeated, offsets).tolist()))
    yield {
        "doc_id": doc_ids,
        "digest": digests,
        "owner": _owner_ids(digests),
        "size": [len(shingles) for shingles in shingle_sets],
        "shared_nearby": [local_overlap[digest] for digest in digests],
    }

    repeated_hashes = _sorted_unique(hashes[is_repeated])
    keys = np.concatenate([hashes[~is_repeated], repeated_hashes])
    owners = np.concatenate(
        [owners[~is_repeated], np.full(len(repeated_hashes), _NO_OWNER)]
    )
    buckets = ((keys >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    bucket_ids, sizes = np.unique(buckets[order], return_counts=True)
    yield {
        "bucket": bucket_ids.astype(np.int32),
        "keys": as_binary(keys[order].astype(np.uint32), lengths_to_offsets(sizes)),
        "owners": as_binary(owners[order], lengths_to_offsets(sizes)),
    }


def _count_shared_shingles(cells: pa.Table) -> pa.Table:
    """Count each set's shingles in this bucket that also appear in another set."""
    keys = np.frombuffer(b"".join(cells["keys"].to_pylist()), np.uint32)
    owners = np.frombuffer(b"".join(cells["owners"].to_pylist()), np.int64)
    sorted_pairs = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    keys = sorted_pairs >> 32
    owners = owners[sorted_pairs.astype(np.uint32)]
    starts = np.flatnonzero(_is_run_start(keys))
    is_multi_owner = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    is_shared = np.repeat(is_multi_owner, np.diff(starts, append=len(keys))) & (
        owners != _NO_OWNER
    )
    owner_ids, counts = np.unique(owners[is_shared], return_counts=True)
    return pa.table({"owner": owner_ids, "shared": counts})


def _owner_ids(digests: list[bytes]) -> np.ndarray:
    """Derive 64-bit set ids from digests. Ids are odd, so they never collide with ``_NO_OWNER``."""
    return np.frombuffer(b"".join(digests), np.int64)[::2] | 1


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_is_run_start(sorted_values)]


def _is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def _is_duplicate(sorted_values: np.ndarray) -> np.ndarray:
    is_start = _is_run_start(sorted_values)
    return ~(is_start & np.roll(is_start, -1))
