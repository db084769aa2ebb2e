"""File system operations that Spark's readers and writers don't provide."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as Spark's readers and writers would resolve it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def require_input_exists(spark: SparkSession, pattern: str, what: str) -> None:
    """Raise FileNotFoundError, describing the input as `what`, if nothing matches `pattern`."""
    if not exists(spark, pattern):
        raise FileNotFoundError(f"No {what} found at {pattern}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file on the driver."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def _list_data_files(spark: SparkSession, pattern: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    return files_df.drop("content").filter("length > 0")


def has_data(spark: SparkSession, pattern: str) -> bool:
    """Return whether an existing location contains anything besides marker and empty files."""
    return not _list_data_files(spark, pattern).isEmpty()


def fingerprint(spark: SparkSession, pattern: str) -> str:
    """Return a digest that changes when matching data files are added, removed or rewritten."""
    digest_expr = "count(*) || '-' || hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
    return _list_data_files(spark, pattern).selectExpr(digest_expr).first()[0]


class TempFolderManager:
    """Allocates unique folder names and cleans up only the folders it allocated."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self._parent = parent
        self._made: set[str] = set()

    def new(self, prefix: str) -> str:
        """Allocate and return a unique folder name under the parent."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def remove_except(self, retained: set[str]) -> None:
        """Delete the folders allocated by this instance, except those in `retained`."""
        for name in self._made - retained:
            fs, hadoop_path = _resolve_hadoop_path(
                self._spark, f"{self._parent}/{name}"
            )
            fs.delete(hadoop_path, True)
        self._made &= retained
