"""Shuffle-free SentencePiece encoding and decoding of DataFrames.

The model is broadcast, and its size is proportional to its vocabulary. Each Python worker reuses it
across tasks, along with its bounded cache of encoded words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.batches import (
    SMALL_CHUNK_BYTES,
    add_computed_columns,
    as_binary,
    as_lists,
    lengths_to_offsets,
    broadcast_with_code,
    sanitize_text,
)
from tickbars.llm.piece_model import PieceModel


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    text: str = "text",
    begin_and_end: bool = True,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``ids`` columns that exactly match the sentencepiece library's output.

    ``ids`` is an array, or a byte string of little-endian 32-bit integers if ``packed`` is set. If
    ``decoded`` is set, the ids are also decoded into a ``decoded`` column in the same pass.

    Null or empty text produces only the BOS and EOS ids. Texts are encoded in linear time without
    truncation. Pieces with equal scores merge left to right. Duplicate rows are preserved.
    """
    model_bc = broadcast_with_code(docs.sparkSession, PieceModel(model_file))

    def encode(texts: pa.Array) -> list:
        model = model_bc.value
        ids, offsets = model.encode(texts)
        if begin_and_end:
            ids, offsets = _add_bos_eos(ids, offsets, model.begin_id, model.end_id)
        ids_array = (
            as_binary(ids.astype("<u4"), offsets) if packed else as_lists(ids, offsets)
        )
        return [
            np.diff(offsets),
            ids_array,
            *([model.decode(ids, offsets)] if decoded else []),
        ]

    added_schema = f"n_tokens long, ids {'binary' if packed else 'array<int>'}"
    added_schema += ", decoded string" if decoded else ""
    return add_computed_columns(
        docs, sanitize_text(text), added_schema, encode, chunk_bytes=SMALL_CHUNK_BYTES
    )


def decode_pieces(df: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Decode an array column of token ids into ``decoded``, matching the sentencepiece library.

    A null or empty array decodes to an empty string, and null ids are skipped. An
    out-of-vocabulary id raises an error.
    """
    model_bc = broadcast_with_code(df.sparkSession, PieceModel(model_file))

    def decode(id_lists: pa.Array) -> list:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return [model_bc.value.decode(id_lists.flatten().to_numpy(), offsets)]

    input_col = F.array_compact(F.col(ids).cast("array<int>"))
    return add_computed_columns(df, input_col, "decoded string", decode)


def _add_bos_eos(
    ids: np.ndarray, offsets: np.ndarray, bos_id: int, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
    ids_with_bos_eos = np.insert(
        ids, positions, np.tile([bos_id, eos_id], len(offsets) - 1)
    )
    return ids_with_bos_eos, offsets + 2 * np.arange(len(offsets))
