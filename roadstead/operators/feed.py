"""Operators on the feed of published report rows, where any port-hour may be republished."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstead.config import DEFAULT_MODEL, STATUSES
from roadstead.functions.numbers import nan_to_null, parse_number
from roadstead.functions.times import WEEK, parse_timestamp, period_index
from roadstead.operators.quantiles import compute_exact_quantiles
from roadstead.operators.scoring import QUANTILE_ACCURACY
from roadstead.operators.sequences import add_lookback_columns, add_running_totals
from roadstead.operators.shaping import LARGE_GROUP, with_column_once
from roadstead.scratch import checkpoint
from roadstead.sources.tables import literal_table

PORT_HOUR = ["port_id", "time"]
SCORES = ("total_system_risk", "risk_delta", "temporal_risk")

_VERSIONED = ("total_system_risk", "risk_delta", "final_status")
_FEED_BLOCKS = 4096


def report_rows(published: DataFrame) -> DataFrame:
    """Normalize rows from the feed or a report table to the schema that all views expect.

    Parses `time_text` into `time` (null if unparseable) and replaces NaN with null. A report
    table has one row per port-hour, so all its rows get the same `feed_id`.
    """
    rows = published.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in published.dtypes
            if dtype == "double"
        }
    )
    if "time_text" in rows.columns:
        rows = with_column_once(rows, "time", parse_timestamp("time_text")).drop(
            "time_text"
        )
    return (
        rows if "feed_id" in rows.columns else rows.withColumn("feed_id", F.expr("0L"))
    )


def parse_report_text(text: DataFrame) -> DataFrame:
    """Parse the available CSV columns into `report_rows` format. Invalid scores become null."""
    parsed_cols = {name: parse_number(name) for name in SCORES if name in text.columns}
    if "feed_id" in text.columns:
        parsed_cols["feed_id"] = F.col("feed_id").cast("long")
    return report_rows(
        text.withColumns(parsed_cols).withColumnRenamed("time", "time_text")
    )


def filter_valid_keys(rows: DataFrame) -> DataFrame:
    """Drop rows with a null `port_id` or `time`."""
    return rows.dropna(subset=PORT_HOUR)


def current_report(rows: DataFrame) -> DataFrame:
    """Return the latest published row for each port and time, even if its scores are null."""
    value_cols = [name for name in rows.columns if name not in PORT_HOUR]
    latest = F.max_by(F.struct(*value_cols), "feed_id").alias("newest")
    return (
        filter_valid_keys(rows)
        .groupBy(*PORT_HOUR)
        .agg(latest)
        .select(*PORT_HOUR, "newest.*")
    )


def _feed_block_expr(rows: DataFrame) -> Column | None:
    """Return a `feed_id` block expression, or None if every port-hour fits in one task."""
    max_group_size, min_id, max_id = (
        rows.groupBy(*PORT_HOUR)
        .agg(
            *map(
                F.expr, ("count(*) AS n", "min(feed_id) AS low", "max(feed_id) AS high")
            )
        )
        .agg(F.max("n"), F.min("low"), F.max("high"))
        .first()
    )
    if max_group_size is None or max_group_size <= LARGE_GROUP:
        return None
    return F.expr(f"feed_id DIV {(max_id - min_id) // _FEED_BLOCKS + 1}")


def build_revision_history(rows: DataFrame) -> DataFrame:
    """Return every version of each port-hour's scores with its validity period (SCD Type 2)."""
    published = filter_valid_keys(rows).select(
        *PORT_HOUR, "feed_id", "published_at", *_VERSIONED
    )
    block = _feed_block_expr(published)
    values = F.struct(*_VERSIONED)
    versions = add_lookback_columns(
        published,
        PORT_HOUR,
        block,
        ["feed_id"],
        lambda window: {"repeats": values.eqNullSafe(F.lag(values).over(window))},
    ).filter("NOT repeats")
    with_valid_to = add_lookback_columns(
        versions if block is None else checkpoint(versions),
        PORT_HOUR,
        block,
        [F.desc("feed_id")],
        lambda window: {"valid_to": F.lag("published_at").over(window)},
    )
    return add_running_totals(
        with_valid_to, PORT_HOUR, block, ["feed_id"], {"version": F.lit(1)}
    ).select(
        *PORT_HOUR,
        F.col("version").cast("int"),
        *_VERSIONED,
        F.col("published_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def select_valid_statuses(report: DataFrame) -> DataFrame:
    """Select port, time and status from rows whose status exactly matches a risk class."""
    return report.filter(F.col("final_status").isin(*STATUSES)).select(
        *PORT_HOUR, "final_status"
    )


def detect_status_changes(statuses: DataFrame) -> DataFrame:
    """Return one row per change in a port's status, given the output of `select_valid_statuses`."""

    def severity_rank(status_col: str) -> Column:
        return F.array_position(F.lit(list(STATUSES)), F.col(status_col))

    return (
        add_lookback_columns(
            statuses.withColumnRenamed("final_status", "to_status"),
            ["port_id"],
            period_index("time", WEEK),
            ["time"],
            lambda window: {
                "previous_time": F.lag("time").over(window),
                "from_status": F.lag("to_status").over(window),
            },
        )
        .filter("from_status != to_status")
        .withColumn(
            "escalated", severity_rank("to_status") > severity_rank("from_status")
        )
        .select(*PORT_HOUR, "previous_time", "from_status", "to_status", "escalated")
    )


def compute_risk_thresholds(
    rows: DataFrame, quantiles: Sequence[float] = DEFAULT_MODEL.quantiles
) -> DataFrame:
    """Compute exact quantiles of total risk, one row per percentile."""
    (risk_quantiles,) = compute_exact_quantiles(
        rows, ["total_system_risk"], quantiles
    ).values()
    thresholds = [
        (round(100 * q), value, risk_quantiles.n)
        for q, value in zip(quantiles, risk_quantiles.values)
    ]
    return literal_table(
        rows.sparkSession, thresholds, "pct INT, threshold DOUBLE, n BIGINT"
    )


def estimate_daily_risk_thresholds(
    rows: DataFrame, quantiles: Sequence[float] = DEFAULT_MODEL.quantiles
) -> DataFrame:
    """Compute approximate quantiles of total risk per day and overall (`all`) in one pass."""
    periods = F.array(F.col("time").cast("date").cast("string"), F.lit("all"))
    approx_quantiles = F.percentile_approx(
        "total_system_risk", list(quantiles), QUANTILE_ACCURACY
    )
    return (
        rows.dropna(subset=["time", "total_system_risk"])
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(approx_quantiles.alias("threshold"), F.count("*").alias("n"))
        .withColumn("pct", F.lit([round(100 * quantile) for quantile in quantiles]))
        .select("period", F.inline(F.arrays_zip("pct", "threshold")), "n")
    )
