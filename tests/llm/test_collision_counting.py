"""Tests for bitset collision counting against a brute-force pairwise count."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tickbars.llm.collision_counting import CollisionIndex

SIZES = st.sampled_from([0, 1, 63, 64, 65, 130])


@settings(max_examples=200, deadline=None, derandomize=True)
@given(SIZES, SIZES, st.sampled_from([1, 7, 32, 33]), st.floats(0, 1))
def test_candidate_pairs_match_brute_force(
    n_queries, n_indexed, n_projections, collision_ratio
):
    index = CollisionIndex(
        0, 1, n_projections, 2.0, round(collision_ratio * n_projections), seed=0
    )
    vectors = np.random.default_rng(3).normal(size=(n_queries + n_indexed, 4))
    queries = vectors[:n_queries]
    indexed = vectors[n_queries:]
    distances = np.abs(
        (queries[:, None] - indexed) @ index._directions(4, n_projections, stream=1)
    )
    expected = (distances < index.half_width).sum(2) >= index.least_collisions
    assert np.array_equal(index.collides(queries, indexed), expected)
