"""Test that the report job computes per-port aggregates once and matches separate passes."""

from datetime import datetime
from unittest.mock import Mock

import pytest

from roadstead.operators import detection, features
from roadstead.plans import stages
from roadstead.queries import risk
from roadstead.sources.dataset import table_path
from roadstead.sources.tables import literal_table, scan_result_csv
from tests import made_up
from tests.comparison import assert_matches_sql, assert_rows


def timestamp_at(hour):
    return datetime(2024, 1, 1, hour)


LABELLED_SCHEMA = (
    "port_id STRING, time TIMESTAMP_NTZ, high_risk_flag BOOLEAN, baseline_risk DOUBLE, "
    "total_system_risk DOUBLE, risk_delta DOUBLE"
)

# Synthetic data: duplicates, a port that is never flagged, and nulls in every column.
EDGE_CASE_ROWS = [
    ("A", timestamp_at(0), False, 0.1, 0.2, 0.1),
    *[("A", timestamp_at(3), True, 0.5, 0.9, 0.4)] * 2,
    ("A", None, True, None, None, None),
    ("AT_ONCE", timestamp_at(1), True, 0.7, None, None),
    ("CALM", timestamp_at(1), False, 0.1, 0.1, 0.0),
    ("TIMELESS", None, True, None, None, None),
    (None, timestamp_at(2), None, 0.2, 0.3, 0.1),
    (None, timestamp_at(4), True, 0.6, 0.8, 0.2),
]


def test_report_job_checkpoints_once_and_writes_port_tables_without_rescanning(
    spark, awkward_dataset, monkeypatch
):
    checkpoint_spy = Mock(wraps=features.checkpoint)
    sink_spy = Mock(wraps=stages.sink_csv)
    monkeypatch.setattr(features, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(stages, "sink_csv", sink_spy)
    risk.risk_report_job(spark, awkward_dataset)
    assert checkpoint_spy.call_count == 1
    outputs = {
        call.args[1].rpartition("/")[2]: call.args for call in sink_spy.call_args_list
    }
    assert set(outputs) == {"risk_scores", "report", "detection_times", "risk_summary"}
    for name, sql in [
        ("detection_times", risk.DETECTION_TIMES_SQL),
        ("risk_summary", risk.PORT_RISK_SUMMARY_SQL),
    ]:
        df, path = outputs[name]
        assert not df.inputFiles()
        assert_matches_sql(
            scan_result_csv(spark, path, df.schema), awkward_dataset, sql
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_combined_detection_and_summary_matches_separate_passes(spark, rows):
    report = literal_table(spark, rows, LABELLED_SCHEMA)
    expected_dfs = detection.detection_times(report), detection.risk_summary(report)
    for actual, expected in zip(
        detection.compute_detection_and_summary(report), expected_dfs, strict=True
    ):
        assert actual.dtypes == expected.dtypes
        assert_rows(actual, expected)


def test_report_job_with_shared_aggregates_matches_separate_stages(spark, tmp_path):
    # Synthetic data: a duplicate hour, NaN, and rows with a null port or time.
    port_hours = [
        *[("A", timestamp_at(0), 1.0, 2, 0.1)] * 2,
        ("A", timestamp_at(1), 4.0, 3, 0.5),
        ("A", None, 9.0, 1, 0.9),
        ("B", timestamp_at(0), float("nan"), 1, None),
        ("B", timestamp_at(2), 2.0, 5, 0.0),
        (None, timestamp_at(1), 3.0, 1, 0.2),
    ]
    routes = [("A", "B"), ("A", "B"), ("B", None)]
    dataset_dir = made_up.write_dataset(
        tmp_path, {"port_hours": port_hours, "routes": routes}
    )
    source_path = table_path(dataset_dir, "port_hours")
    routes_path = table_path(dataset_dir, "routes")
    stages.score_network(spark, source_path, f"{tmp_path}/scores", routes_path)
    expected = stages.publish_report(
        spark, source_path, f"{tmp_path}/scores", f"{tmp_path}/out"
    )
    assert_rows(risk.risk_report_job(spark, dataset_dir), expected)
