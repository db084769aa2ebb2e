"""Parse raw weather responses, score them per port and hour, and join the scores to pings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead import schemas
from roadstead.functions.times import hour_bucket
from roadstead.functions.weather import (
    explain_rejection,
    parse_weather_json,
    weather_score,
)
from roadstead.operators.sequences import event_block_expr, forward_fill
from roadstead.operators.shaping import with_column_once
from roadstead.scratch import checkpoint


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Add `wind_speed` and `rain_1h`, which are null if and only if the response is invalid."""
    parsed = with_column_once(payloads, "parsed", parse_weather_json("payload"))
    return parsed.select(*payloads.columns, "parsed.*")


def get_accepted_responses(parsed: DataFrame) -> DataFrame:
    """Return the port, hour (`time`), `fetched_at` and `weather_score` of each valid response."""
    return parsed.filter("wind_speed IS NOT NULL").select(
        "port_id",
        hour_bucket("fetched_at").alias("time"),
        "fetched_at",
        weather_score("wind_speed", "rain_1h").alias("weather_score"),
    )


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the invalid responses with their rejection reason, message and payload."""
    rejected = parsed.filter("wind_speed IS NULL").withColumn(
        "why", explain_rejection("payload")
    )
    return rejected.select("port_id", "fetched_at", "why.*", "payload")


def split_weather_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payloads into accepted and rejected responses in a single pass."""
    rejected_payload = F.expr("if(wind_speed IS NULL, payload, NULL)")
    parsed = checkpoint(
        parse_responses(payloads).withColumn("payload", rejected_payload)
    )
    return get_accepted_responses(parsed), get_rejected_responses(parsed)


def latest_per_hour(accepted: DataFrame) -> DataFrame:
    """Return the latest response per port and hour, breaking ties by highest score.

    Safe to apply incrementally: running it on its own output plus new responses matches a full
    recompute.
    """
    latest = F.max(F.struct("fetched_at", "weather_score")).alias("winner")
    return (
        accepted.groupBy("port_id", "time")
        .agg(latest)
        .select("port_id", "time", "winner.*")
    )


def build_weather_observations(accepted: DataFrame, ports: DataFrame) -> DataFrame:
    """Build the weather table: one score per known port and hour, with the port's coordinates."""
    return (
        latest_per_hour(accepted)
        .join(ports, "port_id")
        .select(*schemas.names(schemas.WEATHER))
    )


def join_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join `weather_score` on port and hour, leaving it null for unmatched rows."""
    scores = weather.select("port_id", "time", "weather_score")
    return df.join(scores, ["port_id", "time"], "left").select(
        *df.columns, "weather_score"
    )


def fill_missing_weather(df: DataFrame) -> DataFrame:
    """Fill null weather scores with 0.0 (calm)."""
    return df.fillna(0.0, ["weather_score"])


def join_weather_as_of(in_port_pings: DataFrame, accepted: DataFrame) -> DataFrame:
    """As-of join each ping to the `fetched_at` and score of its port's latest response, of any age.

    The match is computed once per port and distinct timestamp and then joined to the pings,
    which avoids skewed window partitions from busy ports or many simultaneous pings.
    """
    pings = in_port_pings.select("vessel_id", "timestamp", "port_id")
    responses = accepted.selectExpr(
        "port_id", "fetched_at AS timestamp", "weather_score"
    )
    response = F.struct(F.col("timestamp").alias("fetched_at"), "weather_score")
    timeline = checkpoint(
        responses.unionByName(pings.drop("vessel_id"), allowMissingColumns=True)
        .groupBy("port_id", "timestamp")
        .agg(F.max("weather_score").alias("weather_score"))
    )
    filled_timeline = forward_fill(
        timeline.withColumn("known", F.when(F.isnotnull("weather_score"), response)),
        ["port_id"],
        event_block_expr(timeline, "port_id", "timestamp"),
        "timestamp",
        "known",
    )
    joined = pings.join(filled_timeline, ["port_id", "timestamp"], "left")
    return fill_missing_weather(joined.select(*pings.columns, "known.*"))
