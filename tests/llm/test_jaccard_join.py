"""Tests for the Jaccard join against all-pairs comparison of synthetic texts near the threshold."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.odd_corpus import create_docs_df, generate_random_words, words_of
from tickbars.llm.components import find_component_roots
from tickbars.llm.divide_skip import InvertedIndex
from tickbars.llm.jaccard_join import jaccard_components, jaccard_pairs
from tickbars.session import configured


def reference_shingle_sets(texts: list[str], width: int) -> list[set]:
    return [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        for words in map(words_of, texts)
    ]


def brute_force_pairs(sets: list[set], threshold_pct: int) -> list[tuple]:
    return [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def brute_force_components(
    texts: list[str], width: int, threshold_pct: int
) -> list[tuple]:
    sets = reference_shingle_sets(texts, width)
    labels = np.arange(len(sets))
    for a, b, _ in brute_force_pairs(sets, threshold_pct):
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return [
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in enumerate(sets)
    ]


def generate_borderline_texts() -> list[str]:
    rng, texts = random.Random(4), []

    def apply_random_edits(words: list[str], n_edits: int) -> list[str]:
        words = list(words)
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice(
                [[], ["the"], generate_random_words(rng, 2)]
            )
        return words

    for length, n_copies in ((90, 200), (40, 40), (300, 15)):
        original = generate_random_words(rng, length)
        texts += [
            apply_random_edits(original, rng.randint(1, 2 + length // 40))
            for _ in range(n_copies)
        ]
    chain = generate_random_words(rng, 400)
    boilerplate = generate_random_words(rng, 60)
    texts += [chain[start : start + 60] for start in range(0, 340, 8)]
    texts += [
        boilerplate + generate_random_words(rng, rng.randint(4, 25)) for _ in range(80)
    ]
    boundary = generate_random_words(rng, 13)
    texts += [
        boundary[:7],
        boundary[:8],
        boundary[:10],
        boundary,
        boundary[:3],
        boundary[:3],
        *[generate_random_words(rng, 30)] * 150,
    ]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    ("width", "percent", "shard_weight"), [(5, 75, 9_000), (2, 90, 500_000)]
)
def test_components_match_brute_force(spark, width, percent, shard_weight):
    texts = generate_borderline_texts()
    docs = create_docs_df(spark, texts).repartition(7)
    components_df = jaccard_components(docs, width, percent / 100, shard_weight)
    assert collect_sorted_rows(components_df) == brute_force_components(
        texts, width, percent
    )


def test_salting_large_groups_and_common_shingles_preserves_components(
    spark, early_salting
):
    texts = generate_borderline_texts()
    components_df = jaccard_components(create_docs_df(spark, texts).repartition(7))
    assert collect_sorted_rows(components_df) == brute_force_components(texts, 5, 75)


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    texts = generate_borderline_texts()
    sets = reference_shingle_sets(texts, 5)
    canonical_ids = [sets.index(shingles) for shingles in sets]
    members_df, pairs_df = jaccard_pairs(
        create_docs_df(spark, [*texts, None]), shard_weight=40_000
    )
    assert collect_sorted_rows(members_df) == list(enumerate([*canonical_ids, None]))
    assert collect_sorted_rows(pairs_df) == [
        pair
        for pair in brute_force_pairs(sets, 75)
        if set(pair[:2]) <= set(canonical_ids)
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 12), min_size=1), st.integers(1, 7)),
        min_size=1,
    ),
    st.sets(st.integers(0, 12)),
)
def test_index_search_returns_sets_meeting_min_overlap(entries, extra_tokens):
    sets, min_overlaps = zip(*entries)
    query = sets[0] | extra_tokens
    index = InvertedIndex([np.array(sorted(tokens)) for tokens in sets])
    posting_lists = index.lists_of(np.array(sorted(query)))
    matches = index.search(
        posting_lists, np.array(min_overlaps), bytearray([1] * len(sets))
    )
    overlaps = [len(tokens & query) for tokens in sets]
    assert list(matches) == [
        (i, count) for i, count in enumerate(overlaps) if count >= min_overlaps[i]
    ]


def test_connected_components_resolve_long_chains_across_partitions(spark):
    chain = random.Random(5).sample(range(-200, 200), 400)
    star_edges = [(999, leaf) for leaf in range(900, 950)]
    edges = [*zip(chain, chain[1:]), *star_edges, (7, 7), (None, 1)]
    expected = dict.fromkeys(range(-199, 200), -200) | dict.fromkeys(
        [*range(901, 950), 999], 900
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            dict(
                collect_sorted_rows(
                    find_component_roots(create_df(spark, edges, "a long, b long"))
                )
            )
            == expected
        )
