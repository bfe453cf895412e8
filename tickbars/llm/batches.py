"""Utilities for applying Python functions to DataFrames in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20

# Processing a chunk needs up to 20x its size in memory, so tasks with a cache use smaller chunks.
SMALL_CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column_name: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name).cast("string"), F.lit("")))


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose last column holds at most ``chunk_bytes`` plus one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        chunk_ids = (
            lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
            // chunk_bytes
        )
        _, starts, row_counts = np.unique(
            chunk_ids, return_index=True, return_counts=True
        )
        for start, row_count in zip(starts, row_counts):
            yield batch.slice(start, row_count)


def map_chunks(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each partition's Arrow batches, chunked by :func:`split_batches`.

    Lowers the session's Arrow batch size limit to ``CHUNK_BYTES`` unless it is already set. The
    default is 16 times larger, and both the JVM and Python hold each batch in off-heap memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from transform(split_batches(batches, chunk_bytes))
        _release_memory()

    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, CHUNK_BYTES)
    return df.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Release unused pool memory to the operating system.

    Python workers are reused across tasks, and Arrow and NumPy do not reuse each other's freed
    memory, so peak usage from different steps would otherwise accumulate.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``target_bytes``. The last batch may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def add_computed_columns(
    df: DataFrame,
    input_column: Column,
    result_ddl: str,
    compute: Callable[[pa.Array], Iterable[Sequence]],
    drop: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``result_ddl`` by applying ``compute`` to chunks of ``input_column``.

    Requires no shuffle. Other columns pass through Python unchanged unless listed in ``drop``.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    excluded_names = {name.lower() for name in (*result_schema.names, *drop)}
    passthrough_fields = [
        field for field in df.schema if field.name.lower() not in excluded_names
    ]
    output_schema = StructType([*passthrough_fields, *result_schema])

    def append_columns(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            *passthrough_columns, values = chunk.columns
            results = [
                pa.array(column, dtype)
                for column, dtype in zip(compute(values), arrow_types)
            ]
            yield pa.record_batch(
                [*passthrough_columns, *results], names=output_schema.names
            )

    columns = [
        *(F.col(f"`{field.name.replace('`', '``')}`") for field in passthrough_fields),
        input_column,
    ]
    input_df = df.select(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )
    return map_chunks(input_df, append_columns, output_schema, chunk_bytes)


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definitions."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that serializes its value with cloudpickle.

    Broadcasts use standard pickle, which would require executors to import this package.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment, returning zero for empty segments."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with one byte string per segment, without copying the values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Extract the values and offsets from an Arrow string or binary array with no nulls."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
