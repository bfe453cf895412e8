"""Tests that token files match the tokenizers library's output and are ordered by document ID."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.helpers import collect_sorted_rows
from tests.llm.odd_corpus import EDGE_CASE_TEXTS, create_docs_df
from tickbars.llm.queries import WORD_TOKENIZER, token_file_index, get_tokenizer_path
from tickbars.llm.token_encoder import TokenEncoder
from tickbars.llm.token_files import TokenShard, read_token_files, write_token_files
from tickbars.session import configured

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_token_ids(
    tokenizer_name: str, texts: list, end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id]
        for t in texts
    ]


def test_documents_are_contiguous_and_ordered_across_shards(spark, corpus_dir, corpus):
    with configured(spark, NO_COALESCE_CONF):
        index_rows = sorted(
            token_file_index(spark, corpus_dir).collect(), key=lambda row: row.start
        )
    encoded = reference_token_ids(WORD_TOKENIZER, [row["text"] for row in corpus], 2)
    expected = [
        (row["doc_id"], len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids in zip(corpus, encoded)
    ]
    actual = [(row.doc_id, row.n_tokens, row.ids_crc32) for row in index_rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.start for row in index_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in index_rows[:-1]]),
    ]
    non_null_ids = sorted(row["doc_id"] for row in corpus if row["doc_id"] is not None)
    assert [row.doc_id for row in index_rows] == [*non_null_ids, None, None]


@pytest.mark.parametrize(("end_id", "dtype"), [(50_256, "<u2"), (3_000_000_000, "<u4")])
def test_token_files_are_flat_memory_mappable_arrays(spark, tmp_path, end_id, dtype):
    output_dir = tmp_path / "token files"
    tokenizer_name = "byte_bpe_50k.json"
    encoder = TokenEncoder(get_tokenizer_path(tokenizer_name), end_id)
    expected = reference_token_ids(tokenizer_name, EDGE_CASE_TEXTS, end_id)
    with configured(spark, NO_COALESCE_CONF):
        write_token_files(
            create_docs_df(spark, EDGE_CASE_TEXTS), str(output_dir), encoder
        )
    (output_dir / "shard-000000-lost.tokens").write_bytes(b"left by a failed task")

    shards = pq.read_table(output_dir / "manifest").sort_by("base").to_pylist()
    token_arrays = [
        np.memmap(output_dir / f"{shard['name']}.tokens", dtype, "r")
        for shard in shards
    ]
    assert len(shards) > 1
    assert np.concatenate(token_arrays).tolist() == [
        token_id for ids in expected for token_id in ids
    ]
    last_shard = TokenShard(output_dir.as_uri(), shards[-1]["name"], dtype)
    assert last_shard[len(last_shard) - 1].tolist() == expected[-1]
    stored = read_token_files(spark, str(output_dir)).select("doc_id", "ids")
    assert collect_sorted_rows(stored) == list(enumerate(expected))
    with pytest.raises(FileExistsError):
        write_token_files(
            create_docs_df(spark, EDGE_CASE_TEXTS), str(output_dir), encoder
        )


def test_by_words_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        TokenEncoder(get_tokenizer_path("byte_bpe_50k.json"), 0, by_words=True)
