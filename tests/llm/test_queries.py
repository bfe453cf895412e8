"""Tests common to all corpus queries."""

import pytest

from tests.helpers import assert_same_table, plan_of, run_sql
from tickbars.llm import queries
from tickbars.specs import load_spec

QUERIES = [
    queries.token_file_index,
    queries.document_licenses,
    queries.document_likelihoods,
    queries.document_languages,
    queries.near_duplicate_documents,
    queries.contaminated_documents,
    queries.sentence_piece_digests,
    queries.document_secrets,
    queries.near_duplicate_embeddings,
    queries.page_verdicts,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.page_verdicts]
)
def test_query_matches_sql_spec_without_cross_join(
    spark, corpus_dir, written_frames, query
):
    result = query(spark, corpus_dir)
    plans = "".join(map(plan_of, [result, *written_frames]))
    assert_same_table(result, run_sql(corpus_dir, load_spec(query.__name__)))
    assert "CartesianProduct" not in plans and "NestedLoop" not in plans
