"""Tests for SimHash grouping against an all-pairs reference, and for Golay key guarantees."""

import random
from itertools import combinations

import numpy as np
import pytest

from roadstead.llm import golay, queries, simhash
from roadstead.llm.components import with_component_id
from roadstead.sources.tables import literal_table
from tests.comparison import assert_rows
from tests.llm import brute_force


def components(ids, fingerprints):
    return brute_force.connected_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )


def expected_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [brute_force.simhash(row[1]) for row in rows]
    return list(zip(ids, fingerprints, components(ids, fingerprints)))


def indices_with_shared_key(key_fn, left, right):
    return {index for index, _ in set(zip(*key_fn(left))) & set(zip(*key_fn(right)))}


def test_words_one_bit_apart_share_a_golay_index():
    # Enumerating all check-bit values covers every syndrome.
    words = np.repeat(0b101100111010 << 11 | np.arange(2048), 23)
    neighbours = words ^ np.tile(1 << np.arange(23), 2048)
    assert len(indices_with_shared_key(golay.fuzzy_indices, words, neighbours)) == len(
        words
    )
    assert np.bincount(golay.fuzzy_indices(words)[0]).max() <= 6


def test_fingerprints_within_hamming_distance_three_share_a_key():
    flip_masks = [
        sum(1 << b for b in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    fingerprints = np.random.default_rng(1).integers(
        -(2**63), 2**63 - 1, len(flip_masks)
    )
    neighbours = fingerprints ^ np.array(flip_masks, np.uint64).view(np.int64)
    assert len(
        indices_with_shared_key(simhash.search_keys, fingerprints, neighbours)
    ) == len(flip_masks)


def test_unrelated_fingerprints_have_few_key_collisions():
    _, keys = simhash.search_keys(
        np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 50_000)
    )
    assert len(keys) - len(np.unique(keys)) < 100


def test_tiling_large_buckets_preserves_links(spark, small_hot_keys):
    rng = random.Random(3)
    varying_bits = rng.sample(range(63), 22)
    fingerprints = list(
        {sum(1 << bit for bit in rng.sample(varying_bits, 6)) for _ in range(400)}
    )
    nodes_df = literal_table(
        spark, [(fp, fp) for fp in fingerprints], "node BIGINT, first_id BIGINT"
    )
    actual_df = with_component_id(
        nodes_df, simhash.link_fingerprints(nodes_df, block_size=8)
    )
    expected = components(fingerprints, fingerprints)
    assert 20 < len(set(expected)) < 380
    assert_rows(actual_df.select("node", "component_id"), zip(fingerprints, expected))


def test_graph_contraction_matches_single_task_labels_for_chains_and_stars(spark):
    chain = random.Random(4).sample(range(300), 300)
    pairs = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (401, 500),
    ]
    links_df = literal_table(spark, pairs, "src BIGINT, dst BIGINT")
    nodes_df = spark.range(502).selectExpr("id AS node", "id AS first_id")
    actual_df = with_component_id(nodes_df, links_df, links_per_task=80).select(
        "node", "component_id"
    )
    component_ids = dict.fromkeys(range(300), 0) | dict.fromkeys(
        [*range(400, 450), 500], 400
    )
    assert_rows(
        actual_df, [(node, component_ids.get(node, node)) for node in range(502)]
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        simhash.link_fingerprints(spark.range(1).toDF("node"), max_distance=4)
