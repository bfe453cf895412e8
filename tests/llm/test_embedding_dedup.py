"""Tests for collision-counting deduplication against all-pairs comparison of synthetic vectors."""

import math

import numpy as np

from tests.helpers import create_df, collect_sorted_rows
from tickbars.llm.embedding_dedup import embedding_components
from tickbars.llm.queries import near_duplicate_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def compute_actual_and_expected(spark, vectors: np.ndarray, **options):
    df = create_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    actual = embedding_components(df, **options).toArrow().sort_by("vec_id").to_pandas()
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    labels = np.arange(len(vectors))
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = np.where(adjacency, labels, len(labels)).min(1), labels
    return actual, adjacency.sum(1) - 1, labels


def test_meets_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(1_000, 48)))
    vectors = np.concatenate(
        [base, rotate_vectors(rng, base, 0.9001) * 7, rotate_vectors(rng, base, 0.8999)]
    )
    actual, expected_n_links, _ = compute_actual_and_expected(
        spark, vectors, cell_size=200
    )
    assert (actual.n_links <= expected_n_links).all()
    assert actual.n_links.sum() >= 0.96 * expected_n_links.sum()


def test_batched_table_search_matches_single_pass(spark):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(200, 16)))
    vectors = np.concatenate([base, rotate_vectors(rng, base, 0.9001)])
    batched, _, _ = compute_actual_and_expected(
        spark, vectors, cell_size=50, tables_at_once=2
    )
    single_pass, _, _ = compute_actual_and_expected(
        spark, vectors, cell_size=50, tables_at_once=100
    )
    assert batched.equals(single_pass)


def test_dense_clusters_chains_and_duplicates_are_counted_once_across_shards(spark):
    rng = np.random.default_rng(1)
    center, duplicate, *chain = normalize_vectors(rng.normal(size=(3, 24)))
    for _ in range(20):
        chain.append(rotate_vectors(rng, chain[-1], 0.93))
    size_by_cosine = {0.999: 300, 0.95: 60, 0.901: 40}
    cluster = [
        rotate_vectors(rng, np.tile(center, (size, 1)), cosine)
        for cosine, size in size_by_cosine.items()
    ]
    parts = [
        *cluster,
        chain,
        [duplicate] * 50,
        [center] * 5,
        rng.normal(size=(200, 24)),
    ]
    vectors = rng.permutation(np.concatenate(parts))
    actual, expected_n_links, expected_labels = compute_actual_and_expected(
        spark, vectors, cell_size=30, recall=1 - 1e-8
    )
    assert actual.n_links.tolist() == expected_n_links.tolist()
    assert actual.component_id.tolist() == expected_labels.tolist()
    assert (actual.kept == (actual.vec_id == expected_labels)).all()


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (23, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    assert collect_sorted_rows(
        embedding_components(create_df(spark, rows, SCHEMA))
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in valid_rows),
        (23, 0, 23, True),
    ]


def test_salting_preserves_results_for_duplicates_and_nulls(spark, early_salting):
    vectors = [[0.0, 1.0], [-0.0, 1.0], [0.0, None, 1.0], [None, 1.0], None]
    df = create_df(spark, list(enumerate(vectors * 40)), SCHEMA).repartition(5)
    assert collect_sorted_rows(embedding_components(df)) == [
        (n, 79, 0, n == 0) if n % 5 < 2 else (n, 0, n, True) for n in range(200)
    ]


def test_handles_conflicting_column_names(spark, corpus_dir):
    duplicates_df = near_duplicate_embeddings(spark, corpus_dir).where("n_links > 0")
    assert collect_sorted_rows(duplicates_df) == [(0, 1, 0, True), (1_000, 1, 0, False)]
