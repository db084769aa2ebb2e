"""Test ML models for holdout performance, look-ahead leakage and behaviour on minimal data."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadstead.functions.times import timestamp_literal
from roadstead.models import classifier, forecast
from roadstead.models.anomaly import detect_anomalies
from roadstead.queries import inputs, learned
from roadstead.queries.risk import LABELLED_ARCHIVE_SQL
from roadstead.sources.dataset import read_table
from tests import made_up
from tests.comparison import assert_matches_sql, assert_rows, run_sql

DISRUPTED_CONDITION = """EXISTS (FROM incidents WHERE incidents.port_id = hourly.port_id
                       AND started_at <= time AND time < coalesce(ended_at, 'infinity'))"""
GROUND_TRUTH_SQL = (
    f"SELECT *, {DISRUPTED_CONDITION} AS disrupted FROM ({inputs.ARCHIVE_SQL}) hourly"
)
HOLDOUT_CONDITION = f"time >= '{inputs.TRAINING_CUTOFF}'"


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def with_ground_truth(result_df, dataset_dir) -> pd.DataFrame:
    ground_truth_pdf = run_sql(
        dataset_dir, f"SELECT * RENAME (time AS hour_start) FROM ({GROUND_TRUTH_SQL})"
    ).to_pandas()
    return result_df.toArrow().to_pandas().merge(ground_truth_pdf)


@pytest.mark.parametrize("dataset", ["medium_dataset", "awkward_dataset"])
def test_fitted_weights_match_least_squares_solution(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    training_sql = f"SELECT 1, a_norm, g_norm, e_norm, {DISRUPTED_CONDITION} FROM ({LABELLED_ARCHIVE_SQL}) hourly"
    training_data = (
        run_sql(dataset_dir, training_sql).to_pandas().dropna().to_numpy(float)
    )
    weights = np.linalg.lstsq(training_data[:, :4], training_data[:, 4])[0]
    sample_counts = len(training_data), int(training_data[:, 4].sum())
    terms = "intercept", "a_norm", "g_norm", "e_norm"
    expected = [(term, weight, *sample_counts) for term, weight in zip(terms, weights)]
    assert_rows(learned.risk_weight_fit(spark, dataset_dir), expected)


def test_classifier_outperforms_dwell_and_base_rate_baselines(spark, medium_dataset):
    scored_pdf = with_ground_truth(
        learned.disruption_classifier(spark, medium_dataset), medium_dataset
    )
    labels = scored_pdf.disrupted
    dwell_auc = area_under_roc(labels, scored_pdf.avg_dwell.fillna(0))
    assert area_under_roc(labels, scored_pdf.probability) > dwell_auc
    assert ((scored_pdf.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_classifier_labels_every_holdout_hour(spark, awkward_dataset):
    scored_df = learned.disruption_classifier(spark, awkward_dataset)
    expected_sql = f"SELECT port_id, time AS hour_start, disrupted FROM ({GROUND_TRUTH_SQL}) WHERE {HOLDOUT_CONDITION}"
    valid_df = scored_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_matches_sql(valid_df, awkward_dataset, expected_sql)


def test_forecast_outperforms_persistence_baseline(spark, medium_dataset):
    forecast_pdf = learned.dwell_forecast(spark, medium_dataset).toArrow().to_pandas()
    errors = forecast_pdf[["predicted_dwell", "previous_dwell"]].sub(
        forecast_pdf.actual_dwell, axis=0
    )
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean())
    assert model_rmse < 0.93 * baseline_rmse


def test_forecast_covers_every_holdout_sample(spark, awkward_dataset):
    expected_sql = f"""
    SELECT now.port_id, time AS hour_start, now.avg_dwell AS actual_dwell,
           before.avg_dwell AS previous_dwell
    FROM ({inputs.ARCHIVE_SQL}) now JOIN port_hours before
      ON before.port_id = now.port_id AND before.hour_start = time - INTERVAL 1 HOUR
    WHERE {HOLDOUT_CONDITION} AND actual_dwell + previous_dwell IS NOT NULL
    """
    forecast_df = learned.dwell_forecast(spark, awkward_dataset)
    valid_df = forecast_df.where("predicted_dwell BETWEEN 0 AND 1e6").drop(
        "predicted_dwell"
    )
    assert_matches_sql(valid_df, awkward_dataset, expected_sql)


def test_predictions_do_not_leak_future_data(spark, tmp_path, small_dataset):
    features_df = inputs.load_archive(spark, small_dataset)
    cutoff = inputs.TRAINING_CUTOFF
    incidents_df = read_table(spark, small_dataset, "incidents")
    classifier.train_classifier(
        features_df, incidents_df, cutoff, f"{tmp_path}/classifier"
    )
    forecast.train_forecast(features_df, cutoff, f"{tmp_path}/forecast")
    forecast_rows = forecast.forecast_dwell(
        features_df, cutoff, f"{tmp_path}/forecast"
    ).collect()
    as_of = timestamp_literal(
        sorted(row.time for row in forecast_rows)[len(forecast_rows) // 2]
    )

    def perturb_features(condition):
        columns = "avg_dwell", "vessel_count", "weather_score"
        return features_df.withColumns(
            {c: F.when(condition, 99).otherwise(F.col(c)) for c in columns}
        )

    def predict_probabilities(df):
        scored_df = classifier.predict_disruption_probability(
            df, cutoff, f"{tmp_path}/classifier"
        )
        return scored_df.where(F.col("time") <= as_of)

    def predict_dwell(df):
        forecast_df = forecast.forecast_dwell(df, cutoff, f"{tmp_path}/forecast")
        return forecast_df.where(F.col("time") <= as_of).drop("actual_dwell")

    assert_rows(
        predict_probabilities(perturb_features(F.col("time") > as_of)),
        predict_probabilities(features_df),
    )
    assert_rows(
        predict_dwell(perturb_features(F.col("time") >= as_of)),
        predict_dwell(features_df),
    )


@pytest.mark.parametrize(
    "dataset", ["small_dataset", "medium_dataset", "awkward_dataset"]
)
def test_port_clusters_are_compact_and_converged(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    clusters_df = learned.port_profile_clusters(spark, dataset_dir)
    profiles_sql = """
    SELECT port_id, avg(avg_dwell) AS mean_dwell, ln(avg(vessel_count)) AS log_load,
           avg(weather_score) AS mean_weather
    FROM port_hours GROUP BY port_id HAVING mean_dwell IS NOT NULL
    """
    assert_matches_sql(clusters_df.drop("cluster_id"), dataset_dir, profiles_sql)
    ports_pdf = clusters_df.toArrow().to_pandas()
    features = ports_pdf[["mean_dwell", "log_load", "mean_weather"]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(ports_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == ports_pdf.cluster_id).mean() >= 0.95
    assert (
        sq_distances[ports_pdf.index, ports_pdf.cluster_id].sum()
        <= 0.6 * (scaled_features**2).to_numpy().sum()
    )


def test_unsupervised_anomaly_scores_detect_logged_incidents(spark, medium_dataset):
    scored_pdf = with_ground_truth(
        learned.learned_anomaly_scores(spark, medium_dataset), medium_dataset
    )
    assert len(scored_pdf) == read_table(spark, medium_dataset, "port_hours").count()
    assert np.isfinite(scored_pdf.anomaly_score).all()
    assert area_under_roc(scored_pdf.disrupted, scored_pdf.anomaly_score) > 0.85
    assert (
        scored_pdf.disrupted[scored_pdf.is_anomaly].mean()
        > 4 * scored_pdf.disrupted.mean()
    )


def test_anomaly_baseline_depends_on_port_and_time_of_day(spark):
    port_hours_df = spark.range(24 * 60).selectExpr(
        "explode(array('quick', 'slow')) AS port_id",
        "TIMESTAMP_NTZ '2023-07-01' + id * INTERVAL 1 HOUR AS time",
        "id",
    )
    features_df = port_hours_df.selectExpr(
        "port_id",
        "time",
        "if(port_id = 'slow' OR id = 500, 5, 0.5D) + 0.05 * sin(id) AS avg_dwell",
        "if(hour(time) >= 12 OR (id = 24 AND port_id = 'slow'), 100, 10) + id % 5 AS vessel_count",
        "0D AS weather_score",
    )
    anomalies_df = (
        detect_anomalies(features_df)
        .where("is_anomaly")
        .select("port_id", "time", "main_signal")
    )
    expected = [
        ("quick", datetime(2023, 7, 21, 20), "dwell"),
        ("slow", datetime(2023, 7, 2), "traffic"),
    ]
    assert_rows(anomalies_df, expected)


def test_models_return_defaults_without_training_history(spark, tmp_path):
    port_hours = [
        ("NEW", datetime(2023, 12, 1, hour), 0.5, 3, 0.0) for hour in range(2)
    ]
    dataset_dir = made_up.write_dataset(tmp_path, {"port_hours": port_hours})
    assert_rows(
        learned.disruption_classifier(spark, dataset_dir).select("probability"),
        [(0.5,)] * 2,
    )
    assert_rows(
        learned.dwell_forecast(spark, dataset_dir).select("predicted_dwell"), [(0.5,)]
    )
    assert_rows(
        learned.port_profile_clusters(spark, dataset_dir).select("cluster_id"), [(0,)]
    )
    assert_rows(
        learned.risk_weight_fit(spark, dataset_dir).drop("term"), [(None, 0, 0)] * 4
    )
    assert_rows(
        learned.learned_anomaly_scores(spark, dataset_dir).select("is_anomaly"),
        [(False,)] * 2,
    )
