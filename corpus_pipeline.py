"""Corpus pipeline: language ID, deduplication, decontamination, secret masking and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns, regardless of their names. Empty input
produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.decontamination import drop_contaminated
from tickbars.llm.jaccard_join import drop_near_duplicates
from tickbars.llm.language_id import fit_language_identifier, identify_languages
from tickbars.llm.queries import PIECE_MODEL, read_table, get_tokenizer_path
from tickbars.llm.secret_scan import mask_secrets
from tickbars.llm.sentence_pieces import encode_pieces
from tickbars.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` for a language in the corpus.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` is filled with
    the prediction. If there are no ``lang`` labels to train on, every text with a letter is kept.
    """
    model = fit_language_identifier(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(_pack_other_columns(docs), model)
    filtered_df = predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return _unpack_other_columns(
        filtered_df, docs, lang=F.coalesce("others.lang", "lang_pred")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and recompute ``n_chars`` for modified texts. No rows are dropped."""
    masked_df = mask_secrets(_pack_other_columns(docs))
    n_chars = F.when(F.col("n_secrets") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    return _unpack_other_columns(masked_df, docs, n_chars=n_chars)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id, lang, source, n_tokens, ids``.

    A null text is encoded as only the BOS and EOS tokens.
    """
    selected_df = docs.select("doc_id", "lang", "source", "text")
    return encode_pieces(selected_df, get_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("language_id", keep_identified),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into an ``others`` struct so outputs can't replace them."""
    return docs.select("text", F.struct("*").dropFields("text").alias("others"))


def _unpack_other_columns(
    df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Reverse ``_pack_other_columns``, replacing the columns given in ``overrides``."""
    exprs = {"text": F.col("text"), **overrides}
    return df.select(
        *(exprs.get(name, df.others[name]).alias(name) for name in docs.columns)
    )
