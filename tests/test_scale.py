"""Test the query plan properties that let jobs scale to large and skewed data."""

import re
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from roadstead.models.context import with_recent_history
from roadstead.operators import feed, links, sequences
from roadstead.operators.dwell import (
    add_ping_gap,
    track_block_expr,
    aggregate_track_points,
)
from roadstead.operators.history import trailing_anomaly, weather_dwell_correlation
from roadstead.operators.ports import locate_in_port_pings
from roadstead.operators.shaping import salted_join
from roadstead.operators.smoothing import smoothed_trend
from roadstead.queries import (
    dwell,
    ingestion,
    network,
    ping_steps,
    reports,
    risk_steps,
    vessels,
)
from roadstead.queries.inputs import (
    load_clean_pings,
    load_in_port_pings,
    load_scored_archive,
)
from roadstead.session import run_concurrently
from roadstead.sources.catalog import load_ports
from tests import made_up
from tests.comparison import assert_matches_sql, assert_rows


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_port_assignment_does_not_shuffle(spark, small_dataset, capsys):
    plan = get_query_plan(ingestion.ping_port_assignment(spark, small_dataset), capsys)
    assert "hashpartitioning" not in plan
    assert "GreaterThanOrEqual(sog,0.0)" in plan
    assert "landed_at" not in plan
    assert plan.count("convert_timezone") == 1


def test_latitude_band_filters_are_pushed_down(spark, small_dataset, capsys):
    plan = get_query_plan(
        locate_in_port_pings(load_clean_pings(spark, small_dataset), load_ports(spark)),
        capsys,
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    for low, high in ((33.0, 35.0), (39.0, 42.0), (50.0, 53.0)):
        assert (
            f"And(GreaterThanOrEqual(lon,{low}),LessThanOrEqual(lon,{high}))"
            in pushed_filters
        )


@pytest.mark.parametrize("query", [reports.hidden_risks, reports.route_node_severity])
def test_views_prune_unused_columns(spark, small_dataset, capsys, query):
    plan = get_query_plan(query(spark, small_dataset), capsys)
    assert not re.search("time_text|published_at|final_status", plan)


@pytest.mark.parametrize(
    "query",
    [
        ping_steps.port_hour_features,
        risk_steps.graph_risk,
        risk_steps.risk_report,
        vessels.port_band_accuracy,
    ],
)
def test_plans_avoid_python_udfs_non_equi_joins_and_single_partitions(
    spark, small_dataset, capsys, query
):
    plan = get_query_plan(query(spark, small_dataset), capsys)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("second", ["id * 2", "0"], ids=["one_vessel", "one_ping"])
def test_skewed_vessel_and_duplicate_pings_are_split_across_partitions(
    spark, unmerged_partitions, second
):
    pings = spark.range(1_000_000).selectExpr(
        "'000000000' AS vessel_id",
        f"TIMESTAMP_NTZ '2024-01-01' + {second} * INTERVAL 1 SECOND AS timestamp",
        "'PORT_A' AS port_id",
        "0D AS speed",
    )
    partition_stats = (
        add_ping_gap(pings)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("time_diff"))
    )
    _, row_counts, gap_counts = zip(*partition_stats.collect())
    assert (sum(row_counts), sum(gap_counts)) == (1_000_000, 999_999)
    assert max(row_counts) < 1_000_000 / 3


def test_salted_join_splits_hot_key_across_partitions(spark, unmerged_partitions):
    skewed_df = spark.range(300_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    lookup_df = spark.range(-1, 1000).selectExpr("id AS key", "id AS fact")
    joined = salted_join(skewed_df, lookup_df, ["key"], "left")
    partition_stats = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count("fact")
    )
    _, row_counts, match_counts = zip(*partition_stats.collect())
    assert (sum(row_counts), sum(match_counts)) == (300_000, 100_000 + 666)
    assert max(row_counts) < 300_000 / 3


def test_scored_archive_plan_has_no_join_or_feature_scan(spark, small_dataset, capsys):
    assert not re.search(
        "Join|port_hours",
        get_query_plan(load_scored_archive(spark, small_dataset), capsys),
    )


def test_block_boundary_overhead_stays_low_with_many_partitions(spark, large_dataset):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8000")
    block = track_block_expr(load_in_port_pings(session, large_dataset)).alias("block")
    block_sizes = (
        aggregate_track_points(load_in_port_pings(spark, large_dataset))
        .groupBy("vessel_id", block)
        .count()
    )
    totals = block_sizes.selectExpr("sum(least(count, 2))", "sum(count)", "max(count)")
    boundary_points, total_points, max_block_size = totals.first()
    assert boundary_points < 0.05 * total_points
    assert max_block_size < 1.25 * sequences.LARGE_GROUP


def test_single_vessel_burst_is_split_despite_outlier_timestamps(spark):
    offset_expr = "IF(id % 100 = 0, -id * 1000, id DIV 100)"
    pings = spark.range(300_000).selectExpr(
        "'0' AS vessel_id",
        f"TIMESTAMP_NTZ '2024-01-01' + {offset_expr} * INTERVAL 1 SECOND AS timestamp",
    )
    assert (
        pings.groupBy(track_block_expr(pings)).count().agg(F.max("count")).first()[0]
        < 1000
    )


def test_queries_match_sql_when_all_keys_are_split_into_blocks(
    spark, awkward_dataset, monkeypatch
):
    for name, value in {
        "LARGE_GROUP": 0,
        "_SAMPLED_SHARE": 1.0,
        "_EVENTS_PER_BLOCK": 3,
    }.items():
        monkeypatch.setattr(sequences, name, value)

    def check_query(module, name):
        result = getattr(module, name)(spark, awkward_dataset)
        assert_matches_sql(
            result, awkward_dataset, getattr(module, f"{name.upper()}_SQL")
        )

    query_names = {
        dwell: "ping_dwell feature_fusion_job features_incremental_merge ping_weather_as_of",
        vessels: "port_calls stationary_spells observed_routes hourly_port_occupancy",
        ingestion: "vessel_position_jumps",
    }
    run_concurrently(
        spark,
        [
            partial(check_query, m, name)
            for m in query_names
            for name in query_names[m].split()
        ],
    )


@pytest.mark.parametrize("query", [dwell.ping_dwell, vessels.hourly_port_occupancy])
def test_blocks_and_boundary_rows_share_one_ping_scan(
    spark, small_dataset, capsys, query
):
    result = query(spark, small_dataset)
    result.collect()
    executed_plan = get_query_plan(result, capsys).partition("== Initial Plan ==")[0]
    assert executed_plan.count("Scan parquet") == 1


@pytest.mark.parametrize("query", [reports.smoothed_trend, vessels.port_calls])
def test_results_are_unchanged_after_executor_loss(spark, small_dataset, query):
    result = query(spark, small_dataset)
    expected = result.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_rows(result, expected)


def test_backtest_with_salted_hubs(spark, awkward_dataset, monkeypatch):
    monkeypatch.setattr(links, "LARGE_GROUP", 1)
    backtest = network.graph_risk_backtest(spark, awkward_dataset)
    assert_matches_sql(backtest, awkward_dataset, network.GRAPH_RISK_BACKTEST_SQL)


def test_revision_history_handles_frequently_republished_port_hour(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed, "LARGE_GROUP", 100)
    monkeypatch.setattr(feed, "_FEED_BLOCKS", 40)
    published_at = datetime(2024, 2, 1)
    hour = "2024-01-01"
    rows = [
        (
            n,
            published_at + timedelta(minutes=n),
            f"P{n % 3 // 2}",
            hour,
            n // 7 % 3,
            None,
            None,
            0.1,
        )
        for n in range(-200, 1000)
    ]
    dataset_dir = made_up.write_dataset(tmp_path, {"report_feed": rows})
    history = reports.report_revision_history(spark, dataset_dir)
    assert_matches_sql(history, dataset_dir, reports.REPORT_REVISION_HISTORY_SQL)


@pytest.mark.parametrize("block_hours", [50, 1344])
def test_model_inputs_do_not_depend_on_block_size(spark, block_hours):
    port_hours = spark.range(2000).selectExpr(
        "'PORT_A' AS port_id",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 HOUR AS time",
        "double(id) AS avg_dwell",
        "id AS vessel_count",
        "0D AS weather_score",
    )
    actual = with_recent_history(port_hours, block_hours)
    means = [(max(0, n - 336) + n - 1) / 2 if n else None for n in range(2000)]
    expected = zip(range(2000), means, means)
    assert_rows(actual.select("vessel_count", "usual_dwell", "usual_count"), expected)


def port_hours(spark, num_ports):
    return spark.range(num_ports * 400).selectExpr(
        "concat('P', id DIV 400) AS port_id",
        "TIMESTAMP_NTZ '2024-01-01' + id % 400 * INTERVAL 1 HOUR AS time",
        "double(nullif(id % 13, 0)) AS avg_dwell",
        "id AS vessel_count",
        "id % 7 / 7 AS weather_score",
        "id % 11 / 11 AS temporal_risk",
    )


@pytest.mark.parametrize("operator", [trailing_anomaly, with_recent_history])
def test_window_task_size_stays_bounded_as_port_count_grows(
    spark, monkeypatch, operator
):
    monkeypatch.setattr(sequences, "_ROWS_PER_TASK", 5000)
    for num_ports in (50, 300):
        partition_sizes = (
            operator(port_hours(spark, num_ports)).rdd.glom().map(len).collect()
        )
        assert sum(partition_sizes) == num_ports * 400
        assert max(partition_sizes) < 10_000


@pytest.mark.parametrize(
    "operator",
    [trailing_anomaly, weather_dwell_correlation, with_recent_history, smoothed_trend],
)
def test_repartitioning_blocks_adds_no_shuffle_and_preserves_results(
    spark, monkeypatch, capsys, operator
):
    baseline = operator(port_hours(spark, 10))
    monkeypatch.setattr(sequences, "_ROWS_PER_TASK", 400)
    repartitioned = operator(port_hours(spark, 10))
    assert get_query_plan(repartitioned, capsys).count("Exchange") == get_query_plan(
        baseline, capsys
    ).count("Exchange")
    assert_rows(repartitioned, baseline)
