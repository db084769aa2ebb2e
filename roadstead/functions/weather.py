"""Column expressions for parsing and scoring weather API responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstead.config import FULL_SCORE_RAIN, FULL_SCORE_WIND

# Fallback for rejected responses that have no message.
DEFAULT_MESSAGE = "No wind data"

_MEASUREMENTS_SCHEMA = "STRUCT<wind: STRUCT<speed: DOUBLE>, rain: STRUCT<`1h`: DOUBLE>>"

# STRING accepts any JSON value, and VARIANT preserves the JSON type.
_ENVELOPE_SCHEMA = "STRUCT<wind: STRING, message: VARIANT>"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'damage')"
)


def _parse_json_object(payload: str, schema: str, result: str, fallback: str) -> Column:
    """Evaluate `result` if the payload is exactly one JSON object, otherwise `fallback`.

    In `result`, `json.body[0]` is the parsed object and `json.damage` is the corrupt record
    column, which is null if the object matches `schema`.

    Spark stops parsing after the first JSON value, so the payload is wrapped in an array followed
    by its checksum. The checksum is only parsed if the payload is complete with no trailing data.
    """
    checksum = f"xxhash64({payload})"
    wrapped = f"""concat('{{"body":[', {payload}, '],"seal":', {checksum}, '}}')"""
    wrapper_schema = f"body ARRAY<{schema}>, seal BIGINT, damage STRING"
    is_object = f"json.seal = {checksum} AND size(json.body) = 1 AND get(json.body, 0) IS NOT NULL"
    # Transform a one-element array so the JSON is parsed once rather than once per reference.
    parsed = f"array(from_json({wrapped}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS}))"
    return F.expr(
        f"transform({parsed}, json -> if({is_object}, {result}, {fallback}))[0]"
    )


def parse_weather_json(payload: str) -> Column:
    """Parse a response into a struct of `wind_speed` and `rain_1h`, or null if it is invalid.

    The payload must be a single JSON object containing a wind object. Measurements must be
    numeric; missing and null values default to 0.
    """
    measurements = """CASE WHEN json.damage IS NULL AND json.body[0].wind IS NOT NULL
        THEN named_struct('wind_speed', coalesce(json.body[0].wind.speed, 0),
                          'rain_1h', coalesce(json.body[0].rain.`1h`, 0)) END"""
    return _parse_json_object(payload, _MEASUREMENTS_SCHEMA, measurements, "NULL")


def explain_rejection(payload: str) -> Column:
    """Return a struct of `reason` and `message` for a response rejected by `parse_weather_json`.

    The reason is `not_object` if the payload is not a single complete JSON object, `no_wind` if
    wind is missing, and `bad_value` if wind or rain has the wrong type.
    """
    object_error = f"""named_struct(
        'reason', if(json.body[0].wind IS NULL, 'no_wind', 'bad_value'),
        'message', if(schema_of_variant(json.body[0].message) = 'STRING',
                      string(json.body[0].message), '{DEFAULT_MESSAGE}'))"""
    non_object_error = (
        f"named_struct('reason', 'not_object', 'message', '{DEFAULT_MESSAGE}')"
    )
    return _parse_json_object(payload, _ENVELOPE_SCHEMA, object_error, non_object_error)


def weather_score(wind: str, rain: str) -> Column:
    """Compute weather severity, capped at 1, treating null measurements as 0."""
    severity = f"zeroifnull({wind}) / {FULL_SCORE_WIND}D + zeroifnull({rain}) / {FULL_SCORE_RAIN}D"
    return F.expr(f"least({severity}, 1)")
