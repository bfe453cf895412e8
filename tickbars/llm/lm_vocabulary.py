"""Corpus word counts and the mapping from words to a small set of model units (word classes).

The most frequent words each get their own unit. Other words map to a unit for their two-character
suffix, or to a fallback unit shared by all remaining suffixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.batches import (
    as_binary,
    as_lists,
    map_chunks,
    lengths_to_offsets,
    sum_segments,
    sanitize_text,
)
from tickbars.llm.recurrent import END_UNIT
from tickbars.llm.words import Words

ENCODED_SCHEMA = "n_tokens long, common_log double, n_rare long, rare_words array<string>, units binary"
UNIT_DTYPE = "u2"
_OTHER_UNIT = END_UNIT + 1
_FIRST_WORD_UNIT = _OTHER_UNIT + 1
_SUFFIX_LENGTH = 2
_MAX_COMMON_WORD_LENGTH = 64


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``word, count`` aggregated over all texts, with A-Z lowercased."""

    def count_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            words = _split_words(chunk.column(0))
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )

    partial_counts_df = map_chunks(
        docs.select(sanitize_text("text")), count_chunks, "word string, count long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def is_short(word_col: str) -> Column:
    """Check the byte length limit for common words, which bounds the broadcast size."""
    return F.octet_length(word_col) <= _MAX_COMMON_WORD_LENGTH


@dataclass(frozen=True)
class Vocabulary:
    """The size-bounded subset of the word counts that is broadcast to every task.

    A token's mass is its add-one smoothed count. ``masses`` holds the total per unit, with one
    extra count in each suffix unit for out-of-vocabulary words.
    """

    common: pa.Array
    common_logs: np.ndarray
    n_word_units: int
    endings: pa.Array
    masses: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(
        cls, counts_df: DataFrame, n_texts: int, n_units: int, n_common: int
    ) -> "Vocabulary":
        """Build from materialized word counts of ``n_texts`` texts, adding one end token each."""
        common = _get_most_frequent_words(counts_df.filter(is_short("word")), n_common)
        top_words = common.slice(0, (n_units - _FIRST_WORD_UNIT) // 2)
        remaining_df = counts_df.filter(
            ~F.col("word").isin(top_words["word"].to_pylist())
        )
        by_suffix = remaining_df.groupBy(
            F.right("word", F.lit(_SUFFIX_LENGTH)).alias("ending")
        )
        suffixes = by_suffix.agg(F.sum(F.col("count") + 1).alias("mass"))
        max_suffixes = n_units - _FIRST_WORD_UNIT - len(top_words)
        suffixes = (
            suffixes.orderBy(F.desc("mass"), "ending").limit(max_suffixes).toArrow()
        )
        n_words, n_distinct = counts_df.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()

        assigned_masses = np.concatenate(
            [top_words["count"].to_numpy() + 1, suffixes["mass"].to_numpy() + 1]
        )
        masses = np.zeros(n_units)
        masses[END_UNIT] = n_texts + 1
        masses[_OTHER_UNIT] = (
            n_words + n_distinct + len(suffixes) + 1 - assigned_masses.sum()
        )
        masses[_FIRST_WORD_UNIT : _FIRST_WORD_UNIT + len(assigned_masses)] = (
            assigned_masses
        )
        return cls(
            common=common["word"].combine_chunks(),
            common_logs=np.log10(common["count"].to_numpy() + 1),
            n_word_units=len(top_words),
            endings=suffixes["ending"].combine_chunks(),
            masses=masses,
            n_texts=n_texts,
            n_tokens=n_words + n_texts,
            n_distinct=n_distinct + (n_texts > 0),
        )

    def encode(self, texts: pa.Array) -> list:
        """Return ``ENCODED_SCHEMA`` columns; ``common_log`` sums the common words' log10 masses."""
        words = _split_words(texts)
        rank = _lookup_indices(words.distinct, self.common)
        suffix_idx = _lookup_indices(
            pc.utf8_slice_codeunits(words.distinct, -_SUFFIX_LENGTH), self.endings
        )
        suffix_unit = np.where(
            suffix_idx < 0,
            _OTHER_UNIT,
            _FIRST_WORD_UNIT + self.n_word_units + suffix_idx,
        )
        unit = np.where(
            (rank >= 0) & (rank < self.n_word_units),
            _FIRST_WORD_UNIT + rank,
            suffix_unit,
        )
        units = np.insert(
            unit.astype(UNIT_DTYPE)[words.codes], words.offsets[1:], END_UNIT
        )
        n_tokens = np.diff(words.offsets) + 1

        log_masses = np.append(self.common_logs, 0)[rank]
        is_rare = (rank < 0)[words.codes]
        n_rare = sum_segments(is_rare, words.offsets)
        return [
            n_tokens,
            sum_segments(log_masses[words.codes], words.offsets),
            n_rare,
            as_lists(
                words.distinct.take(words.codes[is_rare]), lengths_to_offsets(n_rare)
            ),
            as_binary(units, lengths_to_offsets(n_tokens)),
        ]


def _get_most_frequent_words(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the top words, using the lowest power-of-two count cutoff that fits ``limit``."""
    log2_bucket = F.floor(F.log2("count"))
    remaining, min_bucket = limit, 64
    for bucket, size in sorted(
        counts_df.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        if size > remaining:
            break
        remaining, min_bucket = remaining - size, bucket
    frequent = counts_df.filter(log2_bucket >= min_bucket).toArrow()
    return frequent.sort_by([("count", "descending"), ("word", "ascending")])


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts))


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()
