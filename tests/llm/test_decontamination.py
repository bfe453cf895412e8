"""Tests for greedy string tiling and benchmark contamination detection on synthetic texts."""

import random
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.odd_corpus import create_docs_df, generate_random_words
from tickbars.llm.decontamination import find_overlaps, flag_contaminated
from tickbars.llm.queries import contaminated_documents, read_table
from tickbars.llm.string_tiling import greedy_string_tiling

SMALL_VOCAB_TOKENS = st.lists(st.integers(-1, 1), max_size=25)


def reference_tiles(item: list, doc: list, min_length: int) -> list[tuple]:
    item = [*item, "end of item"]
    doc = [*doc, "end of text"]
    tiles = []
    while True:
        longest = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                length = 0
                while item[i + length] == doc[j + length]:
                    length += 1
                longest = (i, j, length) if length > longest[2] else longest
        i, j, length = longest
        if length < min_length:
            return tiles
        item[i : i + length], doc[j : j + length] = ["in item"] * length, [
            "in text"
        ] * length
        tiles.append(longest)


def create_benchmark_df(spark, items: list[list[str]]):
    return create_df(
        spark, list(enumerate(map(" ".join, items))), "item_id long, text string"
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(SMALL_VOCAB_TOKENS, SMALL_VOCAB_TOKENS, st.integers(1, 4))
def test_tiling_matches_brute_force(item, doc, min_length):
    assert greedy_string_tiling(item, doc, min_length) == reference_tiles(
        item, doc, min_length
    )


def test_overlaps_match_pairwise_tiling_with_shared_instruction(spark):
    rng = random.Random(6)
    instruction = "choose the one right answer below".split()
    items = [
        instruction + rng.choices("abcde", k=rng.randint(2, 14)) for _ in range(20)
    ]
    docs = [
        rng.choices("abcde", k=25) + instruction[: rng.randint(0, 9)] for _ in range(40)
    ]
    expected = []
    for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items)):
        tiles = reference_tiles(item, doc, 3)
        if 2 * sum(length for _, _, length in tiles) >= len(item):
            expected.append((doc_id, item_id, tiles))
    overlaps_df = find_overlaps(
        create_docs_df(spark, map(" ".join, docs)), create_benchmark_df(spark, items), 3
    )
    assert (
        collect_sorted_rows(overlaps_df.select("doc_id", "item_id", "tiles"))
        == expected
    )
    assert 50 < len(expected) < 700


def test_detects_reordered_and_reformatted_passages(spark):
    rng = random.Random(7)
    item = generate_random_words(rng, 40)
    filler = generate_random_words(rng, 30)
    cjk_text = "今天天气很好我们一起去公园散步"
    coverage_by_text = {
        " ".join(item[30:] + filler + item[10:30] + filler + item[:10]): 1.0,
        " | ".join(item).upper(): 1.0,
        " ".join(filler + item[:20]): 0.5,
        " ".join(item[:19] * 5): 0.0,
        " ".join(reversed(item)): 0.0,
        f"他说{cjk_text}吧": 1.0,
    }
    flagged_df = flag_contaminated(
        create_docs_df(spark, coverage_by_text),
        create_benchmark_df(spark, [item, item, [cjk_text]]),
    )
    rows = flagged_df.orderBy("doc_id").collect()
    assert [row.coverage for row in rows] == list(coverage_by_text.values())
    assert tuple(rows[0]) == (0, True, 2, 0, 1.0) and tuple(rows[3]) == (
        3,
        False,
        0,
        None,
        0.0,
    )


def test_detects_all_verbatim_items_in_edge_case_corpus(spark, corpus_dir, corpus):
    items = read_table(spark, corpus_dir, "benchmark").filter("item_id >= 0").collect()
    texts = [(row["doc_id"], row["text"] or "") for row in corpus]
    expected_ids = [
        doc_id for doc_id, text in texts if any(item.text in text for item in items)
    ]
    rows = contaminated_documents(spark, corpus_dir).collect()
    assert len(rows) == len(corpus)
    assert (
        sorted(row.doc_id for row in rows if row.contaminated)
        == sorted(expected_ids)
        != []
    )


def test_detects_hot_item_in_every_matching_document(spark, early_salting):
    rng = random.Random(9)
    item = " ".join(generate_random_words(rng, 20))
    texts = [
        " ".join(generate_random_words(rng, 30) + [item] * (n % 3 == 0))
        for n in range(150)
    ]
    benchmark_df = create_df(spark, [(7, item)], "item_id long, text string")
    flagged_df = flag_contaminated(
        create_docs_df(spark, texts).repartition(5), benchmark_df
    )
    assert collect_sorted_rows(flagged_df) == [
        (n, True, 1, 7, 1.0) if n % 3 == 0 else (n, False, 0, None, 0.0)
        for n in range(150)
    ]
