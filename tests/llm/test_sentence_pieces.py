"""Tests for the backtracking encoder and the decoder against the sentencepiece library."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.odd_corpus import EDGE_CASE_TEXTS, collect_row_counts, create_docs_df
from tickbars.llm.piece_model import PieceModel
from tickbars.llm.queries import PIECE_MODEL, sentence_piece_digests, get_tokenizer_path
from tickbars.llm.sentence_pieces import decode_pieces, encode_pieces

many_examples = settings(max_examples=300, deadline=None, derandomize=True)
ANY_ID = st.integers(0, 31_999)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_tokenizer_path(PIECE_MODEL))


def encode_texts(model: PieceModel, texts: list[str]) -> list[list[int]]:
    ids, offsets = model.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@many_examples
@given(st.lists(st.text() | st.text(" ▁.=-\n\raeinst"), min_size=1, max_size=4))
def test_encode_matches_sentencepiece(library, model, texts):
    assert encode_texts(model, texts) == [library.encode(text) for text in texts]


def test_encode_matches_sentencepiece_on_concatenated_pieces_and_tied_scores(
    library, model
):
    sampled_ids = np.random.default_rng(0).integers(259, 32_000, (4_000, 4)).tolist()
    texts = ["".join(library.id_to_piece(ids)) for ids in sampled_ids]
    texts += [
        char * length + suffix
        for char in " -a"
        for length in range(70)
        for suffix in ("", "the")
    ]
    assert encode_texts(model, texts) == library.encode(texts)


@many_examples
@given(
    st.lists(
        st.lists(ANY_ID | st.integers(0, 262) | st.just(28_705)), min_size=1, max_size=4
    )
)
def test_decode_matches_sentencepiece(library, model, sequences):
    ids = np.array(
        [token_id for sequence in sequences for token_id in sequence], np.int32
    )
    offsets = np.cumsum([0, *map(len, sequences)])
    assert model.decode(ids, offsets) == [
        library.decode(sequence) for sequence in sequences
    ]


def test_digests_match_sentencepiece_on_edge_case_corpus(
    spark, corpus_dir, corpus, library
):
    expected = Counter()
    for row in corpus:
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        digests = sha256(np.array(ids, "<u4")), sha256(library.decode(ids).encode())
        expected[
            row["doc_id"], len(ids), *(digest.hexdigest() for digest in digests)
        ] += 1
    assert collect_row_counts(sentence_piece_digests(spark, corpus_dir)) == expected


def test_token_id_arrays_decode_to_text(spark):
    model_file = get_tokenizer_path(PIECE_MODEL)
    round_trip_df = decode_pieces(
        encode_pieces(create_docs_df(spark, EDGE_CASE_TEXTS), model_file), model_file
    )
    expected = [(text or "").replace("▁", " ") for text in EDGE_CASE_TEXTS]
    assert collect_sorted_rows(round_trip_df.select("doc_id", "decoded")) == list(
        enumerate(expected)
    )
    missing_ids_df = create_df(
        spark, [(None,), ([],), ([None, 272],)], "ids array<int>"
    )
    assert collect_sorted_rows(
        decode_pieces(missing_ids_df, model_file).select("decoded")
    ) == [("",), ("",), ("the",)]
