from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.odd_corpus import TABLES, write_edge_case_corpus
from tickbars.llm import hot_keys


@pytest.fixture
def early_salting(monkeypatch) -> None:
    """Lower the hot key threshold so that small tables are salted too."""
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 10)


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, sample_dir) -> str:
    """Return the path to sample data with synthetic edge cases and conflicting column names."""
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    write_edge_case_corpus(data_dir, Path(sample_dir))
    return str(data_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory, corpus_dir) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in (f"{table}.parquet" for table in TABLES):
        pq.write_table(
            pq.read_schema(Path(corpus_dir, name)).empty_table(), data_dir / name
        )
    return str(data_dir)
