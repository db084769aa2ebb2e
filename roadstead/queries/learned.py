"""Queries for models trained on the archive and the incident log."""

from pyspark.sql import DataFrame, SparkSession

from roadstead.models.anomaly import detect_anomalies
from roadstead.models.classifier import predict_disruption_probability, train_classifier
from roadstead.models.clusters import cluster_ports
from roadstead.models.forecast import forecast_dwell, train_forecast
from roadstead.models.weights import fit_weights
from roadstead.operators.incidents import label_disruptions
from roadstead.queries import inputs
from roadstead.scratch import new_scratch_path
from roadstead.sources.dataset import read_table


def risk_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the anomaly, network and weather weights to the logged disruptions."""
    return fit_weights(
        inputs.load_scored_archive(spark, folder),
        read_table(spark, folder, "incidents"),
    )


def disruption_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the disruption probability and true label per port-hour after the training period."""
    features_df = inputs.load_archive(spark, folder)
    incidents_df = read_table(spark, folder, "incidents")
    model_path = new_scratch_path(spark, "classifier")
    train_classifier(features_df, incidents_df, inputs.TRAINING_CUTOFF, model_path)
    predictions_df = predict_disruption_probability(
        features_df, inputs.TRAINING_CUTOFF, model_path
    )
    labelled_df = label_disruptions(predictions_df, incidents_df)
    return inputs.rename_time_to_hour_start(
        labelled_df.select("port_id", "time", "disrupted", "probability")
    )


def dwell_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return one-hour-ahead forecasts for each observed dwell time after the training period."""
    features_df = inputs.load_archive(spark, folder)
    model_path = new_scratch_path(spark, "forecast")
    train_forecast(features_df, inputs.TRAINING_CUTOFF, model_path)
    forecasts_df = forecast_dwell(features_df, inputs.TRAINING_CUTOFF, model_path)
    return inputs.rename_time_to_hour_start(
        forecasts_df.filter("actual_dwell IS NOT NULL")
    )


def port_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group ports into four clusters by dwell time, traffic and weather."""
    return cluster_ports(inputs.load_archive(spark, folder))


def learned_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each port-hour's deviation from the baseline for its port and time of day."""
    return inputs.rename_time_to_hour_start(
        detect_anomalies(inputs.load_archive(spark, folder))
    )
