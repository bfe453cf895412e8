"""Document scoring with a recurrent language model trained on the corpus."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.batches import (
    add_computed_columns,
    from_binary,
    coalesce_batches,
    broadcast_with_code,
    sum_segments,
    sanitize_text,
)
from tickbars.llm.hot_keys import HotKeys
from tickbars.llm.lm_vocabulary import (
    ENCODED_SCHEMA,
    UNIT_DTYPE,
    Vocabulary,
    count_words,
    is_short,
)
from tickbars.llm.recurrent import Network
from tickbars.sources.scratch import materialize

_STREAM_BYTES = 8 << 20


def score_documents(
    docs: DataFrame,
    held_out: Column,
    network: Network = Network(),
    rates: tuple[float, ...] = (0.02, 0.01, 0.005, 0.002),
    common_words: int = 500_000,
) -> DataFrame:
    """Train on the ``doc_id, text`` rows that are not ``held_out``, then score all rows.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended.
    Each input row produces ``doc_id, held_out, n_tokens``, ``n_known`` (its tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 unigram probability with add-one smoothing),
    ``score`` (log10 probability under the model) and ``perplexity``.

    The network predicts a token's unit (word class) from all preceding text. A unit's probability
    is split among its words by count. Up to ``common_words`` frequent words are broadcast. All
    other counts are joined, with hot keys salted, so the vocabulary size is unbounded.

    Training runs for one epoch, with the texts split into one shard per learning rate. Each task
    trains a copy of the weights on its partition of a shard, and Spark averages the copies.
    ``score`` therefore varies slightly with the partitioning; the count-based metrics do not.

    A null or empty text is a single end token. A null ``held_out`` is treated as true. Duplicate
    rows and null ids are counted and scored normally. Without training data, the model is uniform
    over the end token and an unknown word. Other input columns are dropped.
    """
    is_held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    df = docs.select("doc_id", is_held_out, "text")
    train_df = df.filter("NOT held_out")
    counts_df = materialize(count_words(train_df))
    vocab = Vocabulary.of(counts_df, train_df.count(), network.n_units, common_words)
    broadcast_vocab = broadcast_with_code(docs.sparkSession, vocab)
    encoded_df = add_computed_columns(
        df,
        sanitize_text("text"),
        ENCODED_SCHEMA,
        lambda texts: broadcast_vocab.value.encode(texts),
        drop=["text"],
    )
    encoded_df = materialize(
        encoded_df.withColumn("row", F.monotonically_increasing_id())
    )

    weights = network.initial_weights(vocab.masses)
    for shard_id, rate in enumerate(rates):
        shard_df = encoded_df.filter(
            f"NOT held_out AND row % {len(rates)} = {shard_id}"
        )
        weights = _train(shard_df.select("units"), network, weights, rate)

    unit_scores_df = _compute_unit_scores(
        encoded_df.select("row", "units"), network, weights, vocab.masses
    )
    scored_df = _add_unigram_scores(encoded_df, counts_df, vocab).join(
        unit_scores_df, "row"
    )
    log_normaliser = math.log10(vocab.n_tokens + vocab.n_distinct + 1)
    score = F.col("mass_log") + F.col("unit_log")
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(vocab.n_tokens).cast("long").alias("train_tokens"),
        (F.col("mass_log") - F.col("n_tokens") * log_normaliser).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _train(
    train_df: DataFrame, network: Network, weights: np.ndarray, rate: float
) -> np.ndarray:
    """Train one model replica per partition and average the weights, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights, n_tokens = weights.copy(), 0
        for batch in coalesce_batches(batches, _STREAM_BYTES):
            units, _ = from_binary(batch["units"], UNIT_DTYPE)
            network.train(local_weights, units, rate)
            n_tokens += len(units)
        if n_tokens:
            yield pa.record_batch(
                {"weights": [local_weights], "n_tokens": [float(n_tokens)]}
            )

    replicas_df = train_df.mapInArrow(
        train_partition, "weights array<float>, n_tokens double"
    )
    exploded_df = replicas_df.select(
        "n_tokens", F.posexplode("weights").alias("place", "weight")
    )
    means = (
        exploded_df.groupBy("place")
        .agg(F.expr("sum(weight * n_tokens) / sum(n_tokens)"))
        .toArrow()
    )
    averaged = weights.copy()
    averaged[means[0].to_numpy()] = means[1].to_numpy()
    return averaged


def _compute_unit_scores(
    encoded_df: DataFrame, network: Network, weights: np.ndarray, masses: np.ndarray
) -> DataFrame:
    """Return ``row, unit_log``, the per-row sum of log10(unit probability / unit mass)."""
    log_masses = np.log(np.maximum(masses, 1)).astype(weights.dtype)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _STREAM_BYTES):
            units, offsets = from_binary(batch["units"], UNIT_DTYPE)
            log_ratios = network.log_probabilities(weights, units) - log_masses[units]
            scores = sum_segments(log_ratios, offsets) / math.log(10)
            yield pa.record_batch({"row": batch["row"], "unit_log": scores})

    return encoded_df.mapInArrow(score_partition, "row long, unit_log double")


def _add_unigram_scores(
    encoded_df: DataFrame, counts_df: DataFrame, vocab: Vocabulary
) -> DataFrame:
    """Add ``n_known`` and ``mass_log``, the sum of log10(count + 1) over each row's tokens."""
    rare_df = encoded_df.select(
        "row", "held_out", F.explode("rare_words").alias("word")
    )
    # Frequent short training words are broadcast, so only held-out or long words can be hot keys.
    hot_words = HotKeys.of(
        rare_df.filter(F.col("held_out") | ~is_short("word")), "word"
    )
    matched = hot_words.join(rare_df, counts_df).groupBy("row")
    matched = matched.agg(
        F.count("*").alias("n_seen"), F.expr("sum(log10(count + 1)) AS rare_log")
    )
    n_unseen = F.col("n_rare") - F.coalesce("n_seen", F.lit(0)) + int(not vocab.n_texts)
    word_log_mass = F.col("common_log") + F.coalesce("rare_log", F.lit(0.0))
    return encoded_df.join(matched, "row", "left").withColumns(
        {
            "n_known": F.col("n_tokens") - n_unseen,
            "mass_log": word_log_mass + math.log10(vocab.n_texts + 1),
        }
    )
