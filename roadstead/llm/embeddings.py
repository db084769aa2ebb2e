"""Find near-duplicate embeddings with an exact, tiled comparison along the principal axes.

Rotating unit vectors onto their principal axes preserves cosine similarity but concentrates it in
the leading dimensions. The contribution of the remaining dimensions is bounded by the product of
the two suffix norms, so a comparison exits early once the upper bound falls below the threshold.

Identical vectors are deduplicated before comparison. Tasks stay small regardless of how the vectors
cluster, but the number of tiles is quadratic in the number of distinct vectors.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement, pairwise, product
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstead.llm.components import merge_trees, with_component_id
from roadstead.llm.tiles import TILE_KEYS, replicate_to_tiles
from roadstead.llm.workers import Batches, map_batches, prepare_workers
from roadstead.operators.shaping import salted_join
from roadstead.scratch import prepare_lookup_table, checkpoint_to_parquet
from roadstead.session import get_shuffle_partitions

COSINE_THRESHOLD = 0.9

# Total number of vector elements per block. Each vector is shuffled once per block, so blocks
# are as large as worker memory allows: a tile of two blocks takes about 150 MB.
VALUES_PER_BLOCK = 2**22

_ROWS_PER_CHUNK = 512

# The bound is checked where a typical vector's suffix holds these fractions of its energy.
_RESIDUAL_ENERGY_FRACTIONS = (0.5, 0.25, 0.1)

# Per-dimension rounding tolerance, since bounds are computed in single precision.
_FLOAT32_TOLERANCE = 16 * float(np.finfo(np.float32).eps)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by exact powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _second_moments(batches: Batches, width: int) -> Batches:
    moments = np.zeros((width, width))
    for batch in batches:
        unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
        moments += unit_vectors.T @ unit_vectors
    yield pa.record_batch({"cell": np.arange(moments.size), "moment": moments.ravel()})


def _principal_axes(vectors_df: DataFrame, width: int) -> np.ndarray:
    """Return the unit vectors' principal axes as orthonormal columns, by descending energy."""
    same_width_df = vectors_df.filter(F.col("width") == width).select("embedding")
    partial_moments_df = map_batches(
        same_width_df,
        partial(_second_moments, width=width),
        "cell BIGINT, moment DOUBLE",
    )
    moments = (
        partial_moments_df.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    return np.linalg.eigh(
        moments["moment"].to_numpy().reshape(width, width)
    ).eigenvectors[:, ::-1]


def _project_onto_basis(vectors: pa.Array, basis: np.ndarray | None) -> np.ndarray:
    """Project normalized vectors onto `basis` as float32, in chunks to limit float64 memory use."""
    projected = np.empty((len(vectors), len(vectors[0])), np.float32)
    for start in range(0, len(vectors), _ROWS_PER_CHUNK):
        chunk = _l2_normalize(_to_scaled_matrix(vectors.slice(start, _ROWS_PER_CHUNK)))
        projected[start : start + len(chunk)] = (
            chunk if basis is None else chunk @ basis
        )
    return projected


def _cosine_similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    left_matrix = _to_scaled_matrix(left)
    right_matrix = _to_scaled_matrix(right)
    norms = np.outer(
        np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
    )
    return left_matrix @ right_matrix.T / norms


class SuffixBounds:
    """Upper bounds on cosine similarity for unit vectors with high-energy dimensions first."""

    def __init__(self, matrix: np.ndarray) -> None:
        energy = np.einsum("ij,ij->j", matrix, matrix) / len(matrix)
        residual_energy = np.append(np.cumsum(energy[::-1])[::-1], 0)
        stops = sorted(
            {
                int(np.argmax(residual_energy <= fraction))
                for fraction in _RESIDUAL_ENERGY_FRACTIONS
            }
        )
        self._slack = _FLOAT32_TOLERANCE * matrix.shape[1]
        # Each step holds a slice of dimensions, followed by the current and previous suffix norms.
        self._steps = []
        prev_suffix_norms = np.zeros(len(matrix), matrix.dtype)
        for start, stop in pairwise([0, *stops]):
            suffix_norms = np.sqrt(np.vecdot(matrix[:, stop:], matrix[:, stop:]))
            self._steps.append(
                np.column_stack(
                    [matrix[:, start:stop], suffix_norms, prev_suffix_norms]
                )
            )
            prev_suffix_norms = suffix_norms

    def within_reach(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices in `left` and `right` that may form a pair meeting `threshold`.

        Rows with no remaining candidate are pruned after each step. Exits early if none are left.
        """
        bounds, min_bound = 0.0, threshold - self._slack
        for step_index, step in enumerate(self._steps):
            # Negate the old norms so one product adds the dimensions and replaces the norm term.
            signed = step[left]
            signed[:, -1] *= -1
            delta = signed @ step[right].T
            bounds = bounds + delta if step_index else delta
            row_mask = bounds.max(axis=1) >= min_bound
            column_mask = (bounds[row_mask] >= min_bound).any(axis=0)
            left = left[row_mask]
            right = right[column_mask]
            bounds = bounds[row_mask][:, column_mask]
            if not len(left):
                break
        return left, right


def _stride_pairs(
    block_ids: np.ndarray, low: int, high: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Return pairs of index chunks that cover every row pair between blocks `low` and `high`."""

    def split_into_chunks(block_id: int) -> list[np.ndarray]:
        indices = np.flatnonzero(block_ids == block_id)
        return [
            indices[start : start + _ROWS_PER_CHUNK]
            for start in range(0, len(indices), _ROWS_PER_CHUNK)
        ]

    if low == high:
        return combinations_with_replacement(split_into_chunks(low), 2)
    return product(split_into_chunks(low), split_into_chunks(high))


def _compare_tile(tile: pa.Table, axes: Broadcast, threshold: float) -> pa.Table:
    """Return the neighbor count and union-find `root` of each matched `node` within a tile."""
    nodes, copy_counts, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = tile["embedding"].combine_chunks()
    bounds = SuffixBounds(_project_onto_basis(vectors, axes.value.get(len(vectors[0]))))
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for chunk_pair in _stride_pairs(
        block_ids, *(tile[name][0].as_py() for name in TILE_KEYS)
    ):
        left, right = bounds.within_reach(*chunk_pair, threshold)
        if not len(left):
            continue
        adjacency = (
            _cosine_similarities(vectors.take(left), vectors.take(right)) >= threshold
        )
        if chunk_pair[0] is chunk_pair[1]:
            adjacency &= left[:, None] < right
        degrees[left] += adjacency @ copy_counts[right]
        degrees[right] += copy_counts[left] @ adjacency
        rows, columns = np.nonzero(adjacency)
        merge_trees(roots, left[rows], right[columns])
    result = pa.table({"node": nodes, "partners": degrees, "root": nodes[roots]})
    return result.filter(degrees > 0)


def _find_similarity_edges(
    vectors_df: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    spark = vectors_df.sparkSession
    prepare_workers(spark)
    width_counts_df = prepare_lookup_table(vectors_df.groupBy("width").count())
    # The basis does not affect the edges, so only vectors of the most common width are rotated.
    top_widths = [
        row.width for row in width_counts_df.orderBy(F.desc("count"), "width").take(1)
    ]
    axes = spark.sparkContext.broadcast(
        {width: _principal_axes(vectors_df, width) for width in top_widths}
    )
    blocks_for_memory = F.least(
        "count", F.ceil(F.col("count") * F.col("width") / block_values)
    )
    blocks_for_parallelism = F.lit(isqrt(2 * get_shuffle_partitions(spark)))
    num_blocks = F.greatest(
        blocks_for_memory,
        F.least(blocks_for_parallelism, F.ceil(F.col("count") / _ROWS_PER_CHUNK)),
    )
    tiles_df = replicate_to_tiles(
        vectors_df.join(width_counts_df, "width"), "node", num_blocks
    ).drop("count", "first_id")
    return tiles_df.groupBy("width", *TILE_KEYS).applyInArrow(
        lambda tile: _compare_tile(tile, axes, threshold),
        "node BIGINT, partners BIGINT, root BIGINT",
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def similar_vector_groups(
    vectors_df: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` for each input row (`vec_id`, `embedding`).

    Vectors of the same dimension match if their double-precision cosine similarity is at least
    `threshold`. Identical vectors always match, including duplicate rows. `n_links` counts a row's
    direct matches. `component_id` is the minimum id in the connected component, and rows with that
    id are marked `kept`. Rows with a null id can match but never supply the component id. Vectors
    that are null, empty or zero, or contain a null or non-finite element, match nothing.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, not at {threshold}")
    is_valid = _is_finite_nonzero(F.col("embedding"))
    content_hash = F.unhex(F.sha2(F.col("embedding").cast("string"), 256))
    hashed_df = checkpoint_to_parquet(
        vectors_df.select(
            "vec_id", "embedding", F.when(is_valid, content_hash).alias("content")
        )
    )
    distinct_df = checkpoint_to_parquet(
        hashed_df.filter("content IS NOT NULL")
        .groupBy("content", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        # Sort so that node ids are deterministic across task retries.
        .sortWithinPartitions("content")
        .withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.size("embedding")}
        )
    )
    matches_df = checkpoint_to_parquet(
        _find_similarity_edges(distinct_df.drop("content"), threshold, block_values)
    )
    edges_df = (
        matches_df.filter("node != root")
        .selectExpr("node AS src", "root AS dst")
        .distinct()
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes_df = distinct_df.drop("embedding", "width").join(degrees_df, "node", "left")
    components_df = checkpoint_to_parquet(with_component_id(nodes_df, edges_df))
    valid_df = hashed_df.filter("content IS NOT NULL").select("vec_id", "content")
    labeled_df = salted_join(
        valid_df, components_df, ["content"], size="copies"
    ).selectExpr(
        "vec_id", "zeroifnull(partners) + copies - 1 AS n_links", "component_id"
    )
    invalid_df = hashed_df.filter("content IS NULL").selectExpr(
        "vec_id", "0L", "vec_id AS component_id"
    )
    return labeled_df.union(invalid_df).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )
