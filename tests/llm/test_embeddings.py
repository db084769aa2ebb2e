"""Tests for embedding similarity groups, using an all-pairs comparison as the reference."""

import math

import numpy as np

from roadstead.llm import queries
from roadstead.llm.embeddings import SuffixBounds, similar_vector_groups
from roadstead.sources.tables import literal_table
from tests.comparison import assert_rows
from tests.llm import brute_force

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def expected_groups(rows, threshold=0.9):
    def normalize(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    def is_linked(a, b):
        u, v = unit_vectors[a], unit_vectors[b]
        comparable = a != b and u is not None and v is not None and len(u) == len(v)
        return comparable and u @ v >= threshold

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]
    return [
        (
            ids[a],
            sum(bool(is_linked(a, b)) for b in range(len(rows))),
            group_id,
            ids[a] == group_id,
        )
        for a, group_id in enumerate(brute_force.connected_components(ids, is_linked))
    ]


def test_clusters_near_threshold_match_brute_force_across_tiles(spark, small_hot_keys):
    rng = np.random.default_rng(1)
    scales = np.geomspace(1, 0.1, 24)
    centres = rng.normal(size=(30, 24))[rng.integers(30, size=240)]
    vectors = ((centres + 0.35 * rng.normal(size=centres.shape)) * scales).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 120))
    actual_df = similar_vector_groups(
        literal_table(spark, rows, VECTORS_SCHEMA), block_values=24 * 50
    )
    assert_rows(actual_df, expected_groups(rows))


def test_tile_larger_than_one_stride_counts_every_link(spark):
    angles = np.arange(2500) * math.acos(0.9) / 200.5
    rows = list(enumerate(np.column_stack([np.cos(angles), np.sin(angles)]).tolist()))
    actual_df = similar_vector_groups(literal_table(spark, rows, VECTORS_SCHEMA))
    assert_rows(
        actual_df,
        [(n, min(n, 200) + min(2499 - n, 200), 0, n == 0) for n in range(2500)],
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [9.0, -3.0, -3.0, -1.000001]),
    ]
    actual_df = similar_vector_groups(literal_table(spark, rows, VECTORS_SCHEMA))
    assert_rows(actual_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_suffix_bounds_prune_unrelated_vectors_and_keep_near_duplicates():
    vectors = np.random.default_rng(2).normal(size=(400, 64)).astype(np.float32)
    vectors[399] = vectors[5] + 0.2 * vectors[399]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, columns = SuffixBounds(vectors).within_reach(
        np.arange(200), np.arange(200, 400), 0.9
    )
    assert (rows.tolist(), columns.tolist()) == ([5], [399])


def test_empty_input_returns_no_groups(spark):
    assert (
        similar_vector_groups(literal_table(spark, [], VECTORS_SCHEMA)).collect() == []
    )
