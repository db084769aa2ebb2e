"""Risk model formulas. A missing score never triggers an alert."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstead.config import SCALE_EPSILON, SEVERITY_THRESHOLDS, STATUSES, Weights
from roadstead.functions.numbers import sql_double


def z_score(value: str, mean: str, stddev: str) -> Column:
    """Return the signed z-score, or null if the standard deviation is 0 or null."""
    return F.expr(f"try_divide(({value}) - ({mean}), {stddev})")


def minmax_scale(
    value: str, min_value: float | None, max_value: float | None
) -> Column:
    """Scale `value` so that `min_value` maps to 0 and `max_value` to just under 1."""
    value_range = None if min_value is None else max_value - min_value + SCALE_EPSILON
    return F.expr(f"(({value}) - {sql_double(min_value)}) / {sql_double(value_range)}")


def _weighted_sum(*terms: tuple[float, str]) -> Column:
    return F.expr(
        " + ".join(f"{sql_double(weight)} * ({value})" for weight, value in terms)
    )


def baseline_risk(anomaly: str, weather: str, weights: Weights) -> Column:
    """Compute risk from the port's own scaled signals, excluding network risk."""
    return _weighted_sum((weights.anomaly, anomaly), (weights.weather, weather))


def total_system_risk(
    anomaly: str, network: str, weather: str, weights: Weights
) -> Column:
    """Compute total risk as the weighted sum of all three scaled signals."""
    return _weighted_sum(
        (weights.anomaly, anomaly),
        (weights.network, network),
        (weights.weather, weather),
    )


def risk_delta(total: str, baseline: str) -> Column:
    """Return the network's contribution to the total risk."""
    return F.expr(f"({total}) - ({baseline})")


def exceeds_threshold(score: str, threshold: float | None) -> Column:
    """Check whether `score` is strictly above `threshold`; false if either is null."""
    return F.expr(f"(({score}) > {sql_double(threshold)}) IS TRUE")


def _classify_score(
    score: str, thresholds: Sequence[float | None], labels: Sequence[str]
) -> Column:
    lower, upper = map(sql_double, thresholds)
    low_label, middle_label, high_label = labels
    return F.expr(
        f"CASE WHEN ({score}) > {upper} THEN '{high_label}' "
        f"WHEN ({score}) > {lower} THEN '{middle_label}' ELSE '{low_label}' END"
    )


def risk_status(score: str, elevated: float | None, critical: float | None) -> Column:
    """Return the risk class of `score`; a score equal to a threshold gets the lower class."""
    return _classify_score(score, (elevated, critical), STATUSES)


def severity_band(
    peak_risk: str, thresholds: tuple[float, float] = SEVERITY_THRESHOLDS
) -> Column:
    """Classify a port's peak risk as green, orange or red."""
    return _classify_score(peak_risk, thresholds, ("green", "orange", "red"))
