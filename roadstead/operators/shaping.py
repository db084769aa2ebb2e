"""DataFrame helpers for keeping query plans efficient and mitigating data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstead import schemas
from roadstead.session import get_shuffle_partitions

# Groups with more rows than this are spread over several tasks.
LARGE_GROUP = 20_000

# Maximum number of hot keys to track. Any key outside the top 1000 has under 0.1% of the rows.
HOT_KEYS = 1000


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed text, so that later filters do not re-evaluate it.

    Spark pushes a filter below a projection by inlining the expression, but it never
    pushes one below the generator that produces the column.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def add_missing_columns(df: DataFrame, schema: str) -> DataFrame:
    """Add the columns of `schema` that are missing from `df` as typed nulls."""
    missing_fields = [
        field for field in schemas.struct(schema) if field.name not in df.columns
    ]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def has_at_most_rows(df: DataFrame, rows: int) -> bool:
    """Return whether `df` has at most `rows` rows, without fully scanning a larger input."""
    return len(df.select().take(rows + 1)) <= rows


def repeat_rows_with_index(
    rows: DataFrame, count_col: str, chunk: int = LARGE_GROUP
) -> DataFrame:
    """Repeat each row `count_col` times, replacing that column with a 1-based copy index.

    The work is chunked and repartitioned first, so that no single task writes a huge group.
    """
    num_copies = F.col(count_col)
    start = F.col("_start")
    chunks = rows.filter(num_copies > 0).withColumn(
        "_start", F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(chunk)))
    )
    return (
        chunks.repartition(get_shuffle_partitions(rows.sparkSession), *chunks.columns)
        .withColumn(
            count_col,
            F.explode(F.sequence(start + 1, F.least(num_copies, start + chunk))),
        )
        .drop("_start")
    )


def repeat_rows(rows: DataFrame, count_col: str, chunk: int = LARGE_GROUP) -> DataFrame:
    """Repeat each row `count_col` times and drop that column."""
    return repeat_rows_with_index(rows, count_col, chunk).drop(count_col)


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], size: str | None = None
) -> Column | None:
    """Return a predicate that matches hot keys, or None if there are none.

    `size` names a column with the row count per key; if omitted, the counts are computed.
    """
    key_hash = F.xxhash64(*keys)
    key_counts = df.select(key_hash, size) if size else df.groupBy(key_hash).count()
    large_groups = key_counts.toDF("key", "size").filter(F.col("size") > LARGE_GROUP)
    hot_hashes = [
        row.key for row in large_groups.orderBy(F.desc("size")).take(HOT_KEYS)
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def join_in_lanes(
    rows: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `facts`, salting keys that match `hot` and replicating their facts per salt."""
    if hot is None:
        return rows.join(facts, list(on), how)
    num_salts = F.when(hot, get_shuffle_partitions(rows.sparkSession)).otherwise(1)
    salted_df = rows.withColumn("_lane", F.pmod(F.xxhash64("*"), num_salts).cast("int"))
    replicated_df = facts.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Spark estimates an explode at its input size, and would otherwise broadcast the replicated facts.
    return salted_df.join(replicated_df.hint("merge"), [*on, "_lane"], how).drop(
        "_lane"
    )


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Join `rows` to `facts`, detecting and salting hot keys to avoid skew.

    `size` names a column of `facts` with the row count per key; if omitted, the counts are
    computed from `rows`. `how` must be `inner` or one of the left joins.
    """
    is_hot_key = (
        build_hot_key_predicate(facts, on, size)
        if size
        else build_hot_key_predicate(rows, on)
    )
    return join_in_lanes(rows, facts, on, is_hot_key, how)
