"""Test column functions on edge cases. All malformed strings are synthetic."""

import math
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from roadstead import RiskModel
from roadstead.functions import alerts, numbers, risk, times, weather
from roadstead.sources.tables import literal_table


def evaluate(spark, column, values, kind):
    """Evaluate `column` on `values`, supplied as input column `x` of SQL type `kind`."""
    df = literal_table(spark, [(value,) for value in values], f"x {kind}")
    return [result for (result,) in df.select(column).collect()]


def assert_evaluates_to(spark, column, cases, kind="STRING"):
    assert dict(zip(cases, evaluate(spark, column, cases, kind))) == cases


def test_parse_timestamp_accepts_supported_formats(spark):
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "  2024-03-10T02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.1234567Z": datetime(2024, 3, 10, 2, 30, 0, 123456),
        "2024-03-01T01:00:00+02:00": datetime(2024, 2, 29, 23),
        "2024-03-01 01:00-0530": datetime(2024, 3, 1, 6, 30),
        "2024-03-01 01": datetime(2024, 3, 1, 1),
        "2024-02-29": datetime(2024, 2, 29),
        "2024-02": datetime(2024, 2, 1),
        "0999-01-01 00:00:00": datetime(999, 1, 1),
    }
    assert_evaluates_to(spark, times.parse_timestamp("x"), cases)


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    invalid_timestamps = [
        *[
            None,
            "",
            "now",
            "epoch",
            "12:00:00",
            "時刻なし",
            "2024-1-5 1:2:3",
            "2024/01/05",
        ],
        *["2023-02-29 00:00:00", "2024-01-01 24:00:00", "0000-01-01 00:00:00"],
        *[
            "2024-01-01 10:00:0Z",
            "2024-01-01 10:00:00+25:00",
            "2024-01-01 10:00:00 Europe/Oslo",
        ],
    ]
    assert_evaluates_to(
        spark, times.parse_timestamp("x"), dict.fromkeys(invalid_timestamps)
    )


def test_hour_rounding_handles_dst_and_pre_epoch_timestamps(spark):
    cases = {
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23, 59, 59, 500000): datetime(1969, 12, 31, 23),
    }
    assert_evaluates_to(spark, times.hour_bucket("x"), cases, "TIMESTAMP_NTZ")
    cases = {
        datetime(2024, 3, 10, 1): datetime(2024, 3, 10, 1),
        datetime(2024, 3, 10, 1, 0, 0, 1): datetime(2024, 3, 10, 2),
    }
    assert_evaluates_to(spark, times.ceil_to_hour("x"), cases, "TIMESTAMP_NTZ")


def test_current_time_and_timestamp_literals_use_utc(spark):
    (now,) = spark.range(1).select(times.utc_now()).first()
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)
    oslo_noon = datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=1)))
    assert (
        spark.range(1).select(times.timestamp_literal(oslo_noon)).first()[0].hour == 11
    )


def test_parse_number_accepts_only_decimal_notation_and_nan(spark):
    cases = {" -1.5e2 ": -150.0, "+.5": 0.5, "5.": 5.0}
    cases |= dict.fromkeys(
        ["", ".", "1d", "0x1p3", "Infinity", "7,5", "1 2", "nan", None]
    )
    assert_evaluates_to(spark, numbers.parse_number("x"), cases)
    assert math.isnan(*evaluate(spark, numbers.parse_number("x"), ["NaN"], "STRING"))


def test_doubles_round_trip_through_sql_literals(spark):
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, -math.inf, None]
    assert (
        list(spark.range(1).selectExpr(*map(numbers.sql_double, values)).first())
        == values
    )


def test_constant_column_has_zero_stddev_across_partitions(spark):
    constant_df = spark.range(0, 1000, numPartitions=7).withColumn(
        "x", F.lit(0.1 + 0.2)
    )
    assert constant_df.agg(numbers.sample_stddev("x")).first()[0] == 0
    assert constant_df.limit(1).agg(numbers.sample_stddev("x")).first()[0] is None
    assert constant_df.agg(numbers.correlation("x", "id")).first()[0] is None


def test_parses_valid_weather_payloads(spark):
    cases = {
        '{"wind":{"speed":4},"rain":{"1h":1.5}}': (4.0, 1.5),
        ' {\n"wind": {}} ': (0.0, 0.0),
        '{"wind":{"speed":null,"deg":"north"},"rain":null,"message":5}': (0.0, 0.0),
        '{"a":1,"a":2,"wind":{"speed":1,"speed":-2e0}}': (-2.0, 0.0),
    }
    assert_evaluates_to(spark, weather.parse_weather_json("x"), cases)


def test_rejects_invalid_weather_payloads_with_reason(spark):
    default_message = weather.DEFAULT_MESSAGE
    non_object_payloads = [
        *[
            None,
            "",
            "null",
            "5",
            '""',
            '[{"wind":{}}]',
            "{'wind':{}}",
            '{"wind":{"speed":NaN}}',
        ],
        *[
            '{"wind":{}} x',
            '{"wind":{}}{"wind":{}}',
            '{"wind":{}}}',
            '{"message":"cut","wind":{}',
        ],
        *['{"wind":{}},"seal":1}', '{"wind":{}},"more":1', '{"wind":{},}'],
    ]
    bad_value_payloads = [
        *[
            '{"wind":""}',
            '{"wind":[]}',
            '{"wind":{"speed":"7"}}',
            '{"wind":{"speed":"NaN"}}',
        ],
        *[
            '{"wind":{"speed":""}}',
            '{"wind":{"speed":true}}',
            '{"wind":{},"rain":{"1h":{}}}',
        ],
    ]
    cases = {
        **dict.fromkeys(non_object_payloads, ("not_object", default_message)),
        **dict.fromkeys(bad_value_payloads, ("bad_value", default_message)),
        '{"wind":{},"rain":0,"message":"odd"}': ("bad_value", "odd"),
        '{"wind":null,"rain":5,"message":""}': ("no_wind", ""),
        '{"Wind":{},"message":401}': ("no_wind", default_message),
    }
    assert_evaluates_to(spark, weather.parse_weather_json("x"), dict.fromkeys(cases))
    assert_evaluates_to(spark, weather.explain_rejection("x"), cases)


def test_weather_score_has_upper_bound_only(spark):
    cases = {30.0: 1.0, -4.0: -0.2, None: 0.0}
    assert_evaluates_to(
        spark, weather.weather_score("x", "double(NULL)"), cases, "DOUBLE"
    )


def test_value_equal_to_threshold_gets_lower_class(spark):
    statuses = {0.3: "STABLE", 0.6: "ELEVATED", 0.61: "CRITICAL", None: "STABLE"}
    assert_evaluates_to(spark, risk.risk_status("x", 0.3, 0.6), statuses, "DOUBLE")
    severity_bands = {0.3: "green", 0.5: "orange", 0.51: "red", None: "green"}
    assert_evaluates_to(spark, risk.severity_band("x"), severity_bands, "DOUBLE")
    threat_labels = {
        0.2: "NORMAL",
        0.21: "CASCADING RISK",
        None: "NORMAL",
        math.nan: "NORMAL",
    }
    assert_evaluates_to(spark, alerts.threat_label("x"), threat_labels, "DOUBLE")


def test_format_alert_pads_fields_without_truncating(spark):
    rounding_ties = [float(f"0.{digits:04}5") for digits in range(10_000)]
    risks = [*rounding_ties, -0.00005, -0.00001, 1234567.0, math.nan]
    alert_line = alerts.format_alert(
        "'A_VERY_LONG_PORT'", "x", "'🚢'", "'NORMAL'", "12:00:00"
    )
    expected = [
        f"12:00:00   | A_VERY_LONG_PORT | {x:<10.4f} | {'🚢':<12} | NORMAL"
        for x in risks
    ]
    assert evaluate(spark, alert_line, risks, "DOUBLE") == expected


@pytest.mark.parametrize(
    "settings",
    [
        {"steps": -1},
        {"decay": 1.0},
        {"high_risk_quantile": 90},
        {"elevated_quantile": 0.7},
    ],
)
def test_risk_model_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        RiskModel(**settings)
