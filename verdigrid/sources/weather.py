"""Parse readings from raw weather API responses."""

from pyspark.sql import DataFrame

from verdigrid.functions import json_text
from verdigrid.functions.sql import aliased_exprs, with_exprs, with_exprs_once

# Maps each reading to its JSON path in the response, as (parent object, key).
READING_PATHS = {
    "temperature": ("main", "temp"),
    "humidity": ("main", "humidity"),
    "pressure": ("main", "pressure"),
    "clouds": ("clouds", "all"),
}

# The readings as a nested struct for downstream consumers.
COMPACT_WEATHER_EXPR = "struct(struct(temperature AS temp, humidity, pressure) AS weather, struct(clouds AS `all`) AS clouds)"


def parse_weather(responses_df: DataFrame, column: str = "body") -> DataFrame:
    """Add an ``ok`` flag, the four readings and, for an invalid body, the rejection ``reason``.

    A body must be a single JSON object with all four readings as unquoted numbers; otherwise all readings are null.
    """
    parsed_df = with_exprs_once(responses_df, _text=json_text.mark_strings(column))
    parsed_df = with_exprs_once(
        parsed_df, _body=json_text.members("_text", "main", "clouds")
    )
    parsed_df = with_exprs_once(
        parsed_df,
        _sound=json_text.is_single_object("_text", "_body"),
        _main=json_text.members(
            json_text.get_member("_body", "main"), "temp", "humidity", "pressure"
        ),
        _clouds=json_text.members(json_text.get_member("_body", "clouds"), "all"),
    )
    parsed_df = with_exprs_once(
        parsed_df,
        **{
            name: json_text.parse_number(json_text.get_member(f"_{parent}", key))
            for name, (parent, key) in READING_PATHS.items()
        },
    )
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'no_{name}'" for name in READING_PATHS
    )
    parsed_df = with_exprs(
        parsed_df, reason=f"CASE WHEN NOT _sound THEN 'bad_json' {null_checks} END"
    )
    reading_exprs = {
        name: f"IF(reason IS NULL, {name}, NULL)" for name in READING_PATHS
    }
    return parsed_df.select(
        *responses_df.columns,
        *aliased_exprs(ok="reason IS NULL", **reading_exprs),
        "reason",
    )
