"""Exact word counts, and approximate counts of frequent words in bounded memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.sources.exports import export_text
from tickbars.sources.files import require_absent
from tickbars.sources.reports import to_lines
from tickbars.sources.scratch import (
    materialize,
    materialize_with_aggregate,
    create_scratch_folder,
)
from tickbars.sources.tables import load


def count_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """Split on single spaces and return ``word, count`` rows, including empty tokens."""
    return (
        lines.select(F.explode(F.split(column, " ")).alias("word"))
        .groupBy("word")
        .count()
    )


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write a ``word: count`` line for every word in the text files, and return the counts."""
    require_absent(spark, output_path)
    counts = materialize(count_words(spark.read.text(input_path)))
    to_lines(counts, ": ").write.text(output_path)
    return counts


def find_frequent_words(
    texts: DataFrame, column: str = "text", inverse_support: int = 1000
) -> DataFrame:
    """Return all words with frequency at least 1/``inverse_support``, and none below half of that.

    Words are non-empty tokens split on spaces and line breaks. Each task keeps a Misra-Gries sketch
    of ``4 * inverse_support`` counters, so the full vocabulary is never held in memory or shuffled.
    The merged sketches underestimate each count by less than a quarter of the threshold.
    """
    n_counters = 4 * inverse_support

    def build_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = pa.table(
            {"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())}
        )
        n_words = 0
        for batch in batches:
            batch_counts = _count_batch(batch.column(0))
            n_words += pc.sum(batch_counts["n"], min_count=0).as_py()
            counters = _prune_counters(
                pa.concat_tables([counters, batch_counts]), n_counters
            )
        yield from counters.to_batches()
        yield pa.record_batch([[None], [n_words]], schema=counters.schema)

    sketches = (
        texts.select(column).dropna().mapInArrow(build_sketch, "word string, n bigint")
    )
    # The sentinel row with a null word holds the exact total word count.
    totals, n_words = materialize_with_aggregate(
        sketches.groupBy("word").agg(F.sum("n").alias("estimated_count")),
        F.expr("coalesce(max(IF(word IS NULL, estimated_count, 0)), 0)"),
    )
    frequent = totals.dropna().filter(
        F.col("estimated_count") >= 0.75 * n_words / inverse_support
    )
    return frequent.withColumn("total_words", F.lit(n_words).cast("bigint"))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents to text files and count every word in them."""
    text_files = export_text(load(spark, data_dir, "documents"), "text")
    return run_word_count(
        spark, text_files, f"{create_scratch_folder(spark)}/word_counts"
    )


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words in the documents, with approximate counts."""
    return find_frequent_words(load(spark, data_dir, "documents"))


def _count_batch(texts: pa.Array) -> pa.Table:
    for line_end in "\r\n":
        texts = pc.replace_substring(texts, line_end, " ")
    values, counts = pc.split_pattern(texts, " ").flatten().value_counts().flatten()
    words = pa.table({"word": values.cast(pa.string()), "n": counts})
    return words.filter(pc.not_equal(words["word"], ""))


def _prune_counters(counters: pa.Table, limit: int) -> pa.Table:
    """Sum counts by word, then decrement all counters until at most ``limit`` remain positive."""
    merged = counters.group_by("word", use_threads=False).aggregate([("n", "sum")])
    counts = merged["n_sum"].to_numpy()
    if len(counts) > limit:
        counts = counts - np.partition(counts, -limit - 1)[-limit - 1]
    return pa.table({"word": merged["word"], "n": counts}).filter(counts > 0)
