"""Tests for the helpers shared by the text operators."""

import pyarrow as pa
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from tests.llm.odd_corpus import EDGE_CASE_TEXTS, words_of
from tickbars.llm.batches import (
    CHUNK_BYTES,
    add_computed_columns,
    split_batches,
    map_chunks,
    sanitize_text,
)
from tickbars.llm.words import WordCache, Words


def test_text_larger_than_chunk_is_not_split():
    texts = ["a", "b" * 2 * CHUNK_BYTES, None, "c"]
    chunks = split_batches([pa.record_batch({"text": texts})])
    assert [chunk["text"].to_pylist() for chunk in chunks] == [texts[:2], texts[2:]]


def test_word_splitting_handles_sliced_array():
    texts = [text.lower() for text in EDGE_CASE_TEXTS[1:]]
    words = Words.split(pa.array(["left out", *texts]).slice(1))
    flat_words = words.distinct.take(words.codes).to_pylist()
    actual = [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == list(map(words_of, texts))


def test_full_cache_keeps_oldest_entries():
    cache, encode_calls = WordCache(capacity=2), []

    def encode(words: list[str]) -> list[bytes]:
        encode_calls.append(words)
        return [word.upper().encode() for word in words]

    for _ in range(2):
        assert cache.look_up(pa.array(["a", "b", "c"]), encode).to_pylist() == [
            b"A",
            b"B",
            b"C",
        ]
    assert encode_calls == [["a", "b", "c"], ["c"]]


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(F.unhex(F.lit("61ff62")).cast("string").alias("text"))
    result_df = add_computed_columns(
        docs, sanitize_text("text"), "text string", lambda texts: [texts.to_pylist()]
    )
    assert collect_sorted_rows(result_df) == [("a\ufffdb",)]


def test_arrow_batch_limit_is_lowered_unless_set_in_session(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    map_chunks(session.range(1), iter, "id long")
    assert session.conf.get(conf_key) == str(CHUNK_BYTES)
    session.conf.set(conf_key, "1g")
    map_chunks(session.range(1), iter, "id long")
    assert session.conf.get(conf_key) == "1g"
