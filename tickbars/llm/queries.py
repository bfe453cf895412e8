"""Queries that run each corpus operator over its full table with production settings.

Every query takes a Spark session and the data directory. Large outputs are reported as digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.decontamination import flag_contaminated
from tickbars.llm.embedding_dedup import embedding_components
from tickbars.llm.jaccard_join import jaccard_components
from tickbars.llm.language_id import fit_language_identifier, identify_languages
from tickbars.llm.license_scan import scan_licenses
from tickbars.llm.lm_scoring import score_documents
from tickbars.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tickbars.llm.sentence_pieces import encode_pieces
from tickbars.llm.token_encoder import TokenEncoder
from tickbars.llm.token_files import read_token_files, write_token_files
from tickbars.llm.url_filter import RULE_SCHEMA, filter_urls
from tickbars.sources.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = f"{create_scratch_folder(spark)}/tokens"
    encoder = TokenEncoder(get_tokenizer_path(WORD_TOKENIZER), END_ID, by_words=True)
    write_token_files(_read_texts(spark, sf_dir), output_dir, encoder)
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the supporting legal sentences."""
    scanned_df = scan_licenses(_read_texts(spark, sf_dir))
    return scanned_df.select("doc_id", "license", "licenses", "license_sentences")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood with a language model trained on 6/7 of the corpus."""
    return score_documents(_read_texts(spark, sf_dir), _is_held_out(folds=7))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the corpus."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    model = fit_language_identifier(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity of five-word shingles."""
    return jaccard_components(_read_texts(spark, sf_dir))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item."""
    return flag_contaminated(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def sentence_piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    model_file = get_tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(
        _read_texts(spark, sf_dir), model_file, packed=True, decoded=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded_df.select("doc_id", "n_tokens", *digests)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the regex-only findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return scan_secrets(_read_texts(spark, sf_dir), with_names=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.9 and its connected component."""
    return embedding_components(read_table(spark, sf_dir, "embeddings"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule from ``URL_RULES``."""
    rules_df = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    return filter_urls(read_table(spark, sf_dir, "pages"), rules_df).drop("url")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(folds: int) -> Column:
    """Flag rows in the third fold, assigned by CRC32 of the id. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(True))
