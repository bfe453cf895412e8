"""Tests for language identification accuracy on held-out texts."""

import random
import zlib

from pyspark.sql import functions as F

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.odd_corpus import create_docs_df
from tickbars.llm.language_id import fit_language_identifier, identify_languages
from tickbars.llm.queries import document_languages, read_table

# Synthetic languages. Those in the same family differ by a single syllable.
SYLLABLES = {
    "da": ["ska", "vo", "ld", "øj"],
    "no": ["ska", "vo", "ld", "øy"],
    "sv": ["ska", "vo", "ld", "öj"],
    "ru": ["ска", "во", "ы"],
    "uk": ["ска", "во", "ї"],
    "unlisted": ["xi", "qua", "zu"],
}


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = document_languages(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_distinguishes_languages_in_same_family(spark):
    rng = random.Random(3)
    rows = [
        (
            lang,
            " ".join("".join(rng.choices(syllables, k=3)) for _ in range(15)),
            i < 60,
        )
        for lang, syllables in SYLLABLES.items()
        for i in range(80)
    ]
    docs = create_df(spark, rows, "lang string, text string, is_taught boolean")
    model = fit_language_identifier(docs.filter("is_taught"), texts_per_language=40)
    assert model.families.options == ("germanic", "slavic", "unlisted")
    assert model.languages["germanic"].weights.shape[1] == 3
    predictions_df = identify_languages(docs.filter("NOT is_taught"), model)
    assert predictions_df.filter("lang_pred != lang OR score < 0.5").isEmpty()


def test_only_texts_without_letters_are_undetermined(spark, corpus_dir, corpus):
    rows = document_languages(spark, corpus_dir).collect()
    non_alpha_ids = [
        row["doc_id"] for row in corpus if not any(map(str.isalpha, row["text"] or ""))
    ]
    undetermined_ids = [
        row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)
    ]
    assert len(rows) == len(corpus)
    assert sorted(undetermined_ids, key=repr) == sorted(non_alpha_ids, key=repr)
    assert {row.lang_pred for row in rows} == {"de", "en", "es", "fr", "und"}
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_single_language_or_unlabeled_training_data(spark):
    docs = create_docs_df(spark, ["some words"] * 50)
    for lang, expected in (("en", ("en", 1.0)), (None, ("und", 0.0))):
        model = fit_language_identifier(docs.withColumn("lang", F.lit(lang)))
        predictions_df = identify_languages(docs, model).select("lang_pred", "score")
        assert set(collect_sorted_rows(predictions_df)) == {expected}
