"""A small corpus of synthetic edge cases, and helpers for generating more test data."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

TABLES = ("documents", "benchmark", "embeddings", "pages")

# Names that collide with columns created by the operators.
CONFLICTING_COLUMNS = (
    *(
        "_0",
        "bucket",
        "component_id",
        "count",
        "digest",
        "doc",
        "held_out",
        "host",
        "ids",
    ),
    *(
        "license",
        "n_secrets",
        "n_tokens",
        "others",
        "position",
        "row",
        "Score",
        "secrets",
    ),
    *("size", "verdict", "with.dot"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "12345 !!! 678",
    "word",
    "  Two   spaced  words  ",
    "TWO SPACED WORDS",
    "ÉCOLE Straße İstanbul ΟΔΟΣ e\u0301 \u0301 ﬁn ǅ",
    "no\u00a0break\u2003spaces\x1c\x85here\u2028too",
    "漢字とかな 🙂🏳️‍🌈 \U00013000 \ufffd \ufeff\x00 \x01 a\x01",
    "▁marks▁▁ <s> </s> <unk> <0x41> <|endoftext|> it's 'll",
    "a" + " " * 53 + "b\r\n\r\nc;\r",
    "x" * 5_000,
    "again " * 3_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("bdgklmnprstvaeiou", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def write_edge_case_corpus(output_dir: Path, sample_dir: Path) -> None:
    tables = {
        name: pq.read_table(sample_dir / f"{name}.parquet").slice(0, 300)
        for name in TABLES
    }
    sample_docs = tables["documents"].to_pylist()
    rng = random.Random(1)
    leaked_text = tables["benchmark"]["text"][0].as_py()
    english_words = " ".join(
        row["text"] for row in sample_docs if row["lang"] == "en"
    ).split()
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(
            [*rng.choices(english_words, k=40_000), leaked_text, "token = madeup12345"]
        ),
    ]
    vector = tables["embeddings"]["embedding"][0].as_py()
    extra_rows = {
        "documents": [
            *({"doc_id": -i, "text": text} for i, text in enumerate(texts, 1)),
            {"doc_id": 1_000, "lang": "xx"},
            {"doc_id": 2**62, "text": sample_docs[7]["text"], "lang": "en"},
            {"text": sample_docs[7]["text"]},
            {},
            sample_docs[3],
            sample_docs[3],
            sample_docs[4] | {"text": sample_docs[9]["text"]},
        ],
        "benchmark": [
            {"text": leaked_text},
            *({"item_id": -1, "text": t} for t in (None, "", "word")),
        ],
        "embeddings": [
            {},
            {"embedding": vector},
            {"vec_id": 1_000, "embedding": vector},
        ],
        "pages": [
            {},
            *(
                {"page_id": -1, "url": url}
                for url in ("", "example.org/es/", "://", "a://org")
            ),
            *({"url": "HTTP://A.Example.ORG/en/19?x=/es/#y"} for _ in range(2)),
            {"page_id": -2, "url": "http://notexample.org/es/1"},
            {"page_id": -3, "url": "http://example.org:80/es/?to=http://a.com/de/"},
            {"page_id": -4, "url": "http://É.com/DE/\n"},
            {
                "page_id": -5,
                "url": "http://" + "a." * 20_000 + "com/de/" + "b" * 50_000,
            },
        ],
    }
    for name, table in tables.items():
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows[name], table.schema)]
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat("theirs", len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)
