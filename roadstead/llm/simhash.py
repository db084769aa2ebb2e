"""Near-duplicate detection with SimHash, using Golay-code blocking keys to find candidate pairs.

Each half of a fingerprint is a 23-bit segment and a 9-bit tail. If two fingerprints differ in at
most three bits, then by the pigeonhole principle either one half is equal, or one half differs in
a single bit and the other in at most two, which leaves one of its thirds equal. That single bit
lies in the tail, so the segments are equal, or in the segment, so the tails are equal and the
segments share a Golay index. Each case produces keys of about 32 bits, for a total of roughly 27
per fingerprint, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadstead.llm import golay
from roadstead.llm.components import merge_trees, with_component_id
from roadstead.llm.documents import keyed_texts, keep_documents, exclude_documents
from roadstead.llm.tiles import TILE_KEYS, replicate_to_tiles
from roadstead.llm.workers import Batches, map_batches, slices_by_size, make_scalar_udf
from roadstead.operators.shaping import salted_join
from roadstead.scratch import checkpoint_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 1024

_SEED = 42
_SHINGLES_PER_BATCH = 50_000
_MEMBERS_PER_BATCH = 100_000

# The thirds of a 32-bit half, as (bit offset, bit width).
_BIT_SEGMENTS = ((0, 11), (11, 11), (22, 10))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    The text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more
    than half of the shingle hashes. Text shorter than a shingle is treated as a single shingle,
    and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    bit_votes = np.zeros(64, np.int64)
    for batch in batched(map(b" ".join, shingles), _SHINGLES_PER_BATCH):
        hashes = np.array([xxh64_intdigest(shingle, _SEED) for shingle in batch], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int(np.packbits(bit_votes > 0, bitorder="little").view("<i8")[0])


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (fingerprint indices, blocking keys). Close fingerprints share at least one key."""
    halves = (prints & 0xFFFFFFFF, prints >> 32 & 0xFFFFFFFF)
    all_rows = np.arange(len(prints))
    cases = []
    for half, other_half in (halves, halves[::-1]):
        tail, segment = np.divmod(half, 1 << golay.WORD_BITS)
        golay_rows, indices = golay.fuzzy_indices(segment)
        cases.append((all_rows, half))
        for offset, width in _BIT_SEGMENTS:
            third = (other_half >> offset & (1 << width) - 1) << 32
            cases.append((all_rows, third | segment))
            cases.append(
                (golay_rows, (third | tail << golay.WORD_BITS)[golay_rows] | indices)
            )
    keys = [case_id << 48 | key for case_id, (_, key) in enumerate(cases)]
    return np.concatenate([row_indices for row_indices, _ in cases]), np.concatenate(
        keys
    )


def _emit_search_keys(batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = batch["node"].to_numpy()
        row_indices, keys = search_keys(fingerprints)
        yield pa.record_batch({"key": keys, "node": fingerprints[row_indices]})


def _find_close_pairs(
    prints: np.ndarray, tile_sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of close fingerprints within consecutive tiles of `tile_sizes`."""
    left = np.arange(len(prints))
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    for offset in range(1, tile_sizes.max()):
        in_tile = left + offset < tile_ends
        left = left[in_tile]
        tile_ends = tile_ends[in_tile]
        matches = left[
            np.bitwise_count(prints[left] ^ prints[left + offset]) <= max_distance
        ]
        yield matches, matches + offset


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    """Yield edges that preserve close-pair connectivity, at most one per fingerprint and tile."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for rows in slices_by_size(sizes, _MEMBERS_PER_BATCH):
            fingerprints = batch["members"][rows].flatten().to_numpy()
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _find_close_pairs(
                fingerprints.view(np.uint64), sizes[rows], max_distance
            ):
                merge_trees(roots, node_indices[left], node_indices[right])
            non_root = nodes[roots] != nodes
            yield pa.record_batch(
                {"src": nodes[non_root], "dst": nodes[roots[non_root]]}
            )


def link_fingerprints(
    prints: DataFrame, max_distance: int = MAX_DISTANCE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build edges (`src`, `dst`) between the distinct fingerprints in `node`.

    The edges form the same connected components as the full set of close pairs. Skewed keys are
    split into tiles of about `2 * block_size` fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    keys = map_batches(
        prints.select("node"), _emit_search_keys, "key BIGINT, node BIGINT"
    )
    shared_keys = checkpoint_to_parquet(keys.groupBy("key").count().filter("count > 1"))
    candidates = salted_join(keys, shared_keys.hint("merge"), ["key"], size="count")
    tiled = replicate_to_tiles(candidates, "node", F.ceil(F.col("count") / block_size))
    tiles = tiled.repartition("key", *TILE_KEYS).groupBy("key", *TILE_KEYS)
    members = tiles.agg(F.collect_list("node").alias("members")).select("members")
    verify = partial(_verify_candidates, max_distance=max_distance)
    return map_batches(members, verify, "src BIGINT, dst BIGINT").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `document`, `fingerprint` and `component_id` per row of `docs` (`doc_id`, `text`).

    Documents are connected if their fingerprints are within Hamming distance `max_distance`. Each
    connected component is identified by its minimum document id. Texts with no words have
    fingerprint 0 and are matched normally. Rows that share an id are fingerprinted independently.
    Rows with a null id are matched too, but never supply the component id.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    node = make_scalar_udf(docs.sparkSession, hash_text, "BIGINT")(
        F.col("text").cast("binary")
    )
    fingerprints = checkpoint_to_parquet(
        keyed_texts(docs).select("document", node.alias("node"))
    )
    nodes = checkpoint_to_parquet(
        fingerprints.groupBy("node").agg(
            F.min("document.doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = checkpoint_to_parquet(
        with_component_id(nodes, link_fingerprints(nodes, max_distance))
    )
    clustered = salted_join(fingerprints, components, ["node"], size="copies")
    return clustered.select(
        "document", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the unmodified rows whose id equals their component id, without exact duplicates."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = F.col("document.doc_id").eqNullSafe(F.col("component_id"))
    doc_counts = groups.groupBy("document", is_canonical.alias("kept")).count()
    duplicates = checkpoint_to_parquet(doc_counts.filter("NOT kept OR count > 1"))
    repeated_canonical = duplicates.filter("kept")
    if repeated_canonical.isEmpty():
        return exclude_documents(docs, duplicates)
    return exclude_documents(docs, duplicates).union(
        keep_documents(docs, repeated_canonical).dropDuplicates(["doc_id", "text"])
    )
