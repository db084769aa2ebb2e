"""Per-port lag and rolling-window features shared by the models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstead.operators.sequences import split_hourly_with_overlap

_RECENT_HOURS = 3
_BASELINE_HOURS = 14 * 24
_BLOCK_HOURS = 4 * _BASELINE_HOURS


def with_recent_history(
    features: DataFrame, block_hours: int = _BLOCK_HOURS
) -> DataFrame:
    """Add per-port lag and rolling features from strictly earlier hours, null for empty windows.

    `previous_*` are one-hour lags, `recent_dwell` is a trailing three-hour mean and `usual_*`
    are trailing two-week means. `block_hours` affects only partitioning, not the result.
    """
    window = Window.partitionBy("port_id", "block").orderBy("hour")
    lag_window = window.rangeBetween(-1, -1)
    baseline_window = window.rangeBetween(-_BASELINE_HOURS, -1)
    history_cols = {
        "previous_dwell": F.max("avg_dwell").over(lag_window),
        "previous_weather": F.max("weather_score").over(lag_window),
        "recent_dwell": F.avg("avg_dwell").over(
            window.rangeBetween(-_RECENT_HOURS, -1)
        ),
        "usual_dwell": F.avg("avg_dwell").over(baseline_window),
        "usual_count": F.avg("vessel_count").over(baseline_window),
    }
    blocks = split_hourly_with_overlap(features, block_hours, _BASELINE_HOURS)
    return (
        blocks.withColumns(history_cols)
        .filter("NOT is_lead_in")
        .select(*features.columns, *history_cols)
    )
