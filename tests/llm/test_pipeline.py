"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import corpus_pipeline
from tests.llm.odd_corpus import CONFLICTING_COLUMNS, words_of
from tickbars.llm.queries import read_table
from tickbars.llm.secret_scan import find_secrets
from tickbars.sources.scratch import materialize


def test_each_stage_transforms_rows_and_preserves_schema(spark, corpus_dir, corpus):
    docs = read_table(spark, corpus_dir, "documents")
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        stage_outputs.append(docs.collect())
    identified, deduped, decontaminated, masked, encoded = stage_outputs

    assert all(row.lang and any(map(str.isalpha, row.text)) for row in identified)
    assert {row.doc_id for row in identified} >= set(range(300))

    rows_with_id = [row for row in deduped if row.doc_id is not None]
    assert (
        len({tuple(words_of(row.text)) for row in rows_with_id})
        == len(rows_with_id)
        > 250
    )
    assert (
        len({row.doc_id for row in rows_with_id})
        == len(rows_with_id)
        == len(deduped) - 1
    )

    items = read_table(spark, corpus_dir, "benchmark").filter("item_id >= 0").collect()
    expected = [
        row for row in deduped if not any(item.text in row.text for item in items)
    ]
    assert sorted(decontaminated, key=repr) == sorted(expected, key=repr) and len(
        decontaminated
    ) < len(deduped)

    changed_rows = set(masked) - set(decontaminated)
    assert (
        len(changed_rows)
        == sum(bool(find_secrets(row.text)) for row in decontaminated)
        > 0
    )
    assert all(
        row.n_chars == len(row.text) and not find_secrets(row.text)
        for row in changed_rows
    )
    assert all(row[name] == "theirs" for row in masked for name in CONFLICTING_COLUMNS)

    assert len(encoded) == len(masked) == len(decontaminated)
    assert all(row.ids[0] == 1 and row.ids[-1] == 2 for row in encoded)


def test_keeps_unlabeled_texts_that_contain_letters(spark, corpus_dir, corpus):
    docs = read_table(spark, corpus_dir, "documents").filter("lang IS NULL")
    expected = sum(
        any(map(str.isalpha, row["text"] or "")) for row in corpus if not row["lang"]
    )
    assert corpus_pipeline.keep_identified(spark, docs, corpus_dir).count() == expected


def test_stages_after_language_id_keep_null_texts(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").filter("text IS NULL")
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, corpus_dir).count() == 3


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
