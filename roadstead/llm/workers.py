"""Helpers for running this package's NumPy and Arrow code in Spark's Python workers."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from roadstead.scratch import new_scratch_path
from roadstead.sources import files

Batches = Iterable[pa.RecordBatch]

# Vectorized code uses tens of bytes per byte of text, so limit how much is processed at once.
TEXT_SLICE_BYTES = 2 * 2**20

# Python objects use several times as much memory as Arrow, so convert them in small batches.
_RESULTS_PER_BATCH = 64

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_model_cache: WeakKeyDictionary = WeakKeyDictionary()
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package so that workers can import it without having it installed."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        # A package loaded from an archive was already distributed with `--py-files`.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, 'package')}.zip"
        files.write_bytes_atomically(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package and cap the Arrow batch size unless the session already sets a limit.

    The executor and its Python worker each hold several off-heap copies of a batch.
    """
    _ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, str(TEXT_SLICE_BYTES))


def get_or_build[Model](
    broadcast: Broadcast, factory: Callable[[bytes], Model]
) -> Model:
    """Build a model once per worker and cache it until the worker releases the broadcast."""
    if broadcast not in _model_cache:
        _model_cache[broadcast] = factory(broadcast.value)
    return _model_cache[broadcast]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF that returns the SQL type `return_type`."""
    prepare_workers(spark)

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(apply, return_type)


def make_scalar_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap a row-wise Python function as a UDF that transfers data in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_rowwise(*arrays: pa.Array) -> pa.Array:
        results = (func(*(value.as_py() for value in row)) for row in zip(*arrays))
        chunks = [
            pa.array(batch, arrow_type)
            for batch in batched(results, _RESULTS_PER_BATCH)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return make_arrow_udf(spark, apply_rowwise, return_type)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose size, excluding the last row, is under `limit`."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split `texts` into contiguous slices that are small enough to process as one array."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), TEXT_SLICE_BYTES)


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray
) -> pa.DictionaryArray:
    """Dictionary-encode the segments of `data` between consecutive `offsets` as binary values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()


def to_ragged_array(
    segments: pa.LargeBinaryArray, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Convert binary segments to a flat array of dtype `kind` and their offsets into it."""
    _, offsets_buffer, data = segments.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(segments) + 1, 8 * segments.offset
    )
    offsets = offsets // kind.itemsize
    return np.frombuffer(data or b"", kind, offsets[-1]), offsets
