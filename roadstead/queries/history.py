"""Queries over the port-hour archive."""

from pyspark.sql import DataFrame, SparkSession

from roadstead.operators import history
from roadstead.operators.features import anomaly_score
from roadstead.queries import inputs
from roadstead.queries.network import WEIGHTED_ROUTES_SQL
from roadstead.sources.dataset import read_table

_CORRELATION_SQL = """
count(x) AS pairs, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
"""


def dwell_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each port-hour's dwell z-score relative to all ports and hours."""
    dwell_df = inputs.load_archive(spark, folder).select("port_id", "time", "avg_dwell")
    return inputs.rename_time_to_hour_start(anomaly_score(dwell_df))


DWELL_ANOMALY_SCORES_SQL = f"""
SELECT port_id, time AS hour_start, avg_dwell, avg(avg_dwell) OVER () AS mean_dwell,
       stddev_samp(avg_dwell) OVER () AS std_dwell, anomaly_score
FROM ({inputs.ARCHIVE_FEATURES_SQL})
"""


def trailing_dwell_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each port-hour's dwell z-score relative to the port's trailing seven-day window."""
    return inputs.rename_time_to_hour_start(
        history.trailing_anomaly(inputs.load_archive(spark, folder))
    )


TRAILING_DWELL_ANOMALY_SQL = f"""
SELECT port_id, time AS hour_start, count(avg_dwell) OVER week AS history_rows,
       avg(avg_dwell) OVER week AS history_mean,
       CASE WHEN min(avg_dwell) OVER week < max(avg_dwell) OVER week
            THEN (avg_dwell - history_mean) / stddev_samp(avg_dwell) OVER week END AS anomaly_score
FROM ({inputs.ARCHIVE_SQL})
WINDOW week AS (PARTITION BY port_id ORDER BY time
                RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
"""


def port_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each port's hourly features, including open-ended gaps for stale ports."""
    return history.find_coverage_gaps(inputs.load_archive(spark, folder))


PORT_COVERAGE_GAPS_SQL = """
SELECT port_id, hour_start + INTERVAL 1 HOUR AS gap_start,
       coalesce(next_hour - INTERVAL 1 HOUR, last_hour) AS gap_end,
       date_diff('hour', hour_start, gap_end) AS absent_hours, next_hour IS NULL AS is_open
FROM (SELECT *, lead(hour_start) OVER (PARTITION BY port_id ORDER BY hour_start) AS next_hour,
             max(hour_start) OVER () AS last_hour FROM port_hours)
WHERE absent_hours > 0
"""


def weather_dwell_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each port's weather score with its dwell time 0, 3, 6, 12 and 24 hours later."""
    return history.weather_dwell_correlation(inputs.load_archive(spark, folder))


WEATHER_DWELL_CORRELATION_SQL = f"""
SELECT port_id, lag_hours, {_CORRELATION_SQL}
FROM (SELECT cause.port_id, lag_hours, effect.avg_dwell AS y,
             if(effect.avg_dwell IS NULL, NULL, cause.weather_score) AS x
      FROM (SELECT *, unnest([0, 3, 6, 12, 24]) AS lag_hours FROM ({inputs.ARCHIVE_SQL})) cause
      LEFT JOIN ({inputs.ARCHIVE_SQL}) effect
        ON effect.port_id = cause.port_id AND effect.time = cause.time + to_hours(lag_hours)
       AND cause.weather_score IS NOT NULL)
GROUP BY port_id, lag_hours
"""


def route_dwell_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each route's source dwell time with its destination dwell time 24 hours later."""
    routes_df = read_table(spark, folder, "routes")
    return history.route_dwell_correlation(
        inputs.load_archive(spark, folder), routes_df
    )


ROUTE_DWELL_CORRELATION_SQL = f"""
WITH route AS MATERIALIZED ({WEIGHTED_ROUTES_SQL}),
     measured AS (FROM ({inputs.ARCHIVE_SQL}) WHERE avg_dwell IS NOT NULL)
SELECT src, dst, {_CORRELATION_SQL}
FROM route LEFT JOIN (
    SELECT src, dst, cause.avg_dwell AS x, effect.avg_dwell AS y
    FROM route JOIN measured cause ON cause.port_id = src
    JOIN measured effect ON effect.port_id = dst AND effect.time = cause.time + INTERVAL 24 HOURS
) USING (src, dst)
GROUP BY src, dst
"""
