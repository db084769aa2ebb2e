"""Test blockwise sequence operators against standard window functions, pandas and NumPy."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadstead.operators import ordering, sequences, smoothing
from roadstead.operators.quantiles import compute_exact_quantiles
from roadstead.operators.shaping import repeat_rows
from roadstead.sources.tables import literal_table
from tests.comparison import assert_rows


def step_bucket():
    return F.expr("step DIV 10")


@pytest.fixture(scope="module")
def series(spark):
    """Return sequences of varying density, with zero to ten rows per ten-step block."""
    rng = random.Random(3)
    rows = [
        (key, step, rng.choice([None, None, rng.randrange(100)]))
        for key, density in {"full": 1.0, "half": 0.5, "sparse": 0.08}.items()
        for step in range(300)
        if rng.random() < density
    ]
    return literal_table(
        spark, [*rows, ("single", 5, 1)], "key STRING, step INT, value INT"
    )


@pytest.mark.parametrize("reach", [0, 1, 4, 12])
def test_lookback_matches_standard_window(series, reach):
    def build_columns(window):
        return {"recent": F.sum("value").over(window.rowsBetween(-reach, 0))}

    actual = sequences.add_lookback_columns(
        series, ["key"], step_bucket(), ["step"], build_columns, reach
    )
    assert_rows(
        actual,
        series.withColumns(build_columns(Window.partitionBy("key").orderBy("step"))),
    )


def test_running_totals_match_standard_window(series):
    amount = F.zeroifnull("value")
    actual = sequences.add_running_totals(
        series, ["key"], step_bucket(), ["step"], {"n": amount}
    )
    window = Window.partitionBy("key").orderBy("step")
    assert_rows(actual, series.withColumn("n", F.sum(amount).over(window)))


def test_forward_fill_matches_standard_window(series):
    actual = sequences.forward_fill(series, ["key"], step_bucket(), "step", "value")
    window = Window.partitionBy("key").orderBy("step")
    assert_rows(actual, series.withColumn("value", F.last("value", True).over(window)))


def test_repeat_rows_distributes_output_across_partitions(spark):
    counts = [("none", 0), ("one", 1), ("many", 1003)]
    repeated = repeat_rows(
        literal_table(spark, counts, "name STRING, n BIGINT"), "n", chunk=10
    )
    assert_rows(repeated.groupBy("name").count(), [("one", 1), ("many", 1003)])
    assert repeated.select(F.spark_partition_id()).distinct().count() == 8


_rng = random.Random(5)
SAMPLES = {
    "uniform": [_rng.random() for _ in range(3001)],
    "mostly_tied": [0.25] * 2000 + [_rng.random() for _ in range(500)],
    "neighbouring_doubles": [0.5 + step * 2**-53 for step in range(700)],
    "wide": [_rng.choice([-1, 1]) * 10 ** _rng.uniform(-3, 9) for _ in range(900)],
    "single": [-7.0],
}


@pytest.mark.parametrize("buckets", [16, 4096])
@pytest.mark.parametrize("name", SAMPLES)
def test_quantiles_match_numpy(spark, name, buckets):
    values = SAMPLES[name]
    probabilities = [0.0, 0.33, 0.66, 0.9, 1.0]
    df = literal_table(spark, [(x,) for x in [*values, None, math.nan]], "x DOUBLE")
    actual = compute_exact_quantiles(df, ["x"], probabilities, buckets)["x"]
    assert actual.n == len(values)
    assert actual.values == pytest.approx(
        np.quantile(values, probabilities), rel=1e-12, abs=0
    )


def test_quantiles_handle_all_null_columns_and_infinities(spark):
    rows = [(None, x) for x in (-math.inf, -1e308, 0.0, 2.0, 3.0, 1e308, math.inf)]
    df = literal_table(spark, rows, "nothing DOUBLE, extreme DOUBLE")
    actual = compute_exact_quantiles(df, ["nothing", "extreme"], [0.0, 0.5])
    assert actual == {"nothing": (0, (None, None)), "extreme": (7, (-math.inf, 2.0))}


def _make_hourly_df(spark, values_by_port, column):
    rows = [
        (port, datetime(2023, 1, 1) + timedelta(hours=i + i // 500 * 900), value)
        for port, values in values_by_port.items()
        for i, value in enumerate(values)
    ]
    return literal_table(
        spark, rows, f"port_id STRING, time TIMESTAMP_NTZ, {column} DOUBLE"
    )


def _as_floats(rows, column):
    return np.array([row[column] for row in rows], dtype=float)


@pytest.mark.parametrize("decay", [0.7, 0.05, 0.999])
def test_ewma_matches_pandas_and_is_sorted(spark, decay):
    rng = random.Random(7)
    values_with_nulls = [
        None if rng.random() < 0.1 else rng.random() for _ in range(2500)
    ]
    histories = {
        "A": [1.0, 0.0, None, 0.5],
        "B": [None] * 3 + values_with_nulls + [None] * 3000 + values_with_nulls[:50],
        "C": [None, None],
    }
    hourly_df = _make_hourly_df(spark, histories, "total_system_risk").repartition(5)
    actual = _as_floats(
        smoothing.temporal_risk(hourly_df, decay).collect(), "temporal_risk"
    )
    expected = [
        pd.Series(x, dtype=float).ewm(alpha=1 - decay).mean()
        for x in histories.values()
    ]
    np.testing.assert_allclose(actual, np.concatenate(expected), rtol=1e-11)


@pytest.mark.parametrize(("length", "block_rows"), [(12, 2), (500, 64), (9000, 4096)])
def test_moving_average_spans_block_boundaries(
    spark, unmerged_partitions, length, block_rows
):
    rng = random.Random(9)
    values = [None if rng.random() < 0.4 else rng.random() for _ in range(length)]
    trend = smoothing.smoothed_trend(
        _make_hourly_df(spark, {"A": values}, "temporal_risk"), 5, block_rows
    )
    actual = _as_floats(trend.orderBy("time").collect(), "smoothed_signal")
    np.testing.assert_allclose(
        actual, pd.Series(values).rolling(5, min_periods=1).mean()
    )


def test_row_numbers_span_partitions_with_identical_timestamps(
    spark, unmerged_partitions
):
    df = spark.range(1000).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' AS time", "-id AS feed_id"
    )
    numbered = ordering.add_row_numbers(ordering.order_by_time(df))
    assert numbered.select(F.spark_partition_id()).distinct().count() == 8
    assert [(row.row_no, row.feed_id) for row in numbered.collect()] == [
        (i + 1, i - 999) for i in range(1000)
    ]
