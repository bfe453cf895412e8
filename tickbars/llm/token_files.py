"""Store a corpus as flat files of token ids that can be memory-mapped for training.

A directory contains shards in ascending ``doc_id`` order. Each shard consists of three headerless
files of little-endian integers:

- ``<name>.tokens``: the token ids, uint16 if the vocabulary fits and uint32 otherwise;
- ``<name>.offsets``: each document's start offset in the shard, then the shard's end, as uint64;
- ``<name>.docs``: each ``doc_id``, as int64.

The ``manifest`` Parquet table lists each shard with its ``base``, the total token count of all
preceding shards. It is written last and references only complete files, so readers never see
partial output from a failed task.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.batches import (
    CHUNK_BYTES,
    as_binary,
    as_lists,
    map_chunks,
    broadcast_with_code,
    sanitize_text,
)
from tickbars.llm.token_encoder import TokenEncoder
from tickbars.session import get_shuffle_partitions
from tickbars.sources.files import FileSystemClient, require_absent

_SHARD_SCHEMA = "shard long, name string, n_docs long, n_tokens long"
_SUFFIXES = ("tokens", "offsets", "docs")


def write_token_files(docs: DataFrame, folder: str, encoder: TokenEncoder) -> None:
    """Tokenize ``doc_id, text`` rows and write them to a new directory accessible to all executors.

    Rows are range-partitioned by ``doc_id`` into at most ``spark.sql.shuffle.partitions`` shards.
    Each task streams its shard to storage and returns one metadata row. Base offsets are the prefix
    sums of the shards' token counts.

    Null or empty text produces only the end id, and texts are never truncated. Rows with duplicate
    ``doc_id`` values are all written, ordered by a hash of their text. Rows with a null ``doc_id``
    sort last and have no entry in ``.docs``. Empty input produces an empty manifest. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    require_absent(spark, folder)
    fs_client = FileSystemClient(spark, folder)
    fs_client.make_folder(folder)
    uri = fs_client.uri(folder)
    encoder_bc = broadcast_with_code(spark, encoder)

    texts_df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = map_chunks(
        sorted_df,
        lambda batches: _write_shard(batches, uri, encoder_bc.value),
        _SHARD_SCHEMA,
    )

    shards = sorted(shards_df.collect())
    base_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest_rows = [
        (*shard, base, encoder.dtype) for shard, base in zip(shards, base_offsets)
    ]
    manifest_df = spark.createDataFrame(
        manifest_rows, f"{_SHARD_SCHEMA}, base long, dtype string"
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document. ``start`` is the global token offset.

    ``ids`` is an array, or a byte string of little-endian 32-bit integers if ``packed`` is set.
    """
    uri = FileSystemClient(spark, folder).uri(folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(uri, entry["name"], entry["dtype"])
            yield from _read_shard(shard, entry["base"], packed)

    shards_df = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    ids_type = "binary" if packed else "array<long>"
    return shards_df.mapInArrow(
        read_shards, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


class TokenShard:
    """Random-access reader for one shard: ``shard[i]`` returns the token ids of document ``i``.

    Files on a mounted file system are memory-mapped. Other file systems use range reads.
    """

    def __init__(self, folder_uri: str, name: str, dtype: str):
        filesystem, folder = fs.FileSystem.from_uri(folder_uri)
        opener = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        self._tokens, offsets, docs = (
            opener(f"{folder}/{name}.{suffix}") for suffix in _SUFFIXES
        )
        self._dtype = np.dtype(dtype)
        self.offsets = np.frombuffer(offsets.read_buffer(), "<i8")
        self.doc_ids = np.frombuffer(docs.read_buffer(), "<i8")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, place: int) -> np.ndarray:
        return self.ids(self.offsets[place], self.offsets[place + 1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the shard range ``[start, end)``, which may span documents."""
        self._tokens.seek(start * self._dtype.itemsize)
        data = self._tokens.read_buffer((end - start) * self._dtype.itemsize)
        return np.frombuffer(data, self._dtype)


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder_uri: str, encoder: TokenEncoder
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        paths = (f"{folder}/{name}.{suffix}" for suffix in _SUFFIXES)
        tokens, offsets, docs = (
            stack.enter_context(filesystem.open_output_stream(p)) for p in paths
        )
        offsets.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            ids, batch_offsets = encoder.encode(batch["text"])
            tokens.write(ids)
            offsets.write((batch_offsets[1:] + n_tokens).astype("<u8"))
            docs.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + batch.num_rows, n_tokens + len(ids)
    metadata = {
        "shard": partition_id,
        "name": name,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([metadata])


def _read_shard(
    shard: TokenShard, base_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    _, batch_starts, batch_sizes = np.unique(
        shard.offsets[:-1] * 4 // CHUNK_BYTES, return_index=True, return_counts=True
    )
    to_arrow, dtype = (as_binary, "<u4") if packed else (as_lists, "i8")
    for start, size in zip(batch_starts, batch_sizes):
        offsets = shard.offsets[start : start + size + 1]
        doc_ids = pa.array(shard.doc_ids[start : start + size])
        ids = shard.ids(offsets[0], offsets[-1])
        batch_offsets = offsets - offsets[0]
        yield pa.record_batch(
            {
                "doc_id": pa.concat_arrays(
                    [doc_ids, pa.nulls(size - len(doc_ids), pa.int64())]
                ),
                "start": offsets[:-1] + base_offset,
                "n_tokens": np.diff(offsets),
                "ids": to_arrow(ids.astype(dtype), batch_offsets),
            }
        )
