"""Tests for date/time and JSON expressions. The malformed inputs are synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from railtally.functions.times import (
    parse_date,
    timestamp_ntz_from_micros,
    timestamp_ntz_from_seconds,
    epoch_micros,
    epoch_seconds,
    floor_timestamp,
)
from railtally.operators.frames import create_literal_df
from tests.builders import responses


@pytest.fixture
def evaluate(spark):
    """Evaluate an expression on the `text` column, mapping each input string to its result."""

    def evaluate_expression(expression, inputs):
        df = create_literal_df(
            spark, [{"text": text} for text in inputs], "text string"
        )
        return dict(df.repartition(1).select("text", expression).collect())

    return evaluate_expression


TIMESTAMP_CASES = {
    "2023-05-01T06:00:00.000Z": datetime(2023, 5, 1, 6),
    "2023-05-01T06:00:00Z": datetime(2023, 5, 1, 6),
    "2023-05-02T01:30:00+03:00": datetime(2023, 5, 1, 22, 30),
    "2023-05-01T23:45:00.5-03:30": datetime(2023, 5, 2, 3, 15, 0, 500_000),
    "2023-03-26T03:30:00.123456789Z": datetime(2023, 3, 26, 3, 30, 0, 123_456),
    "2023-10-29T03:30:00.000Z": datetime(2023, 10, 29, 3, 30),
    "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500_000),
    "2023-02-30T06:00:00.000Z": None,
    "2023-05-01T24:00:00.000Z": None,
    "2023-05-01T06:00:00": None,
    "2023-05-01 06:00:00.000Z": None,
    "2023-5-01T006:00:00.000Z": None,
    "2023-05-01T06:00:00Z\n": None,
    "2023-05-01": None,
    "n/a": None,
    "": None,
    None: None,
}


def test_timestamps_are_parsed_strictly_and_normalized_to_utc(evaluate):
    assert (
        evaluate(timestamp_ntz_from_micros(epoch_micros("text")), TIMESTAMP_CASES)
        == TIMESTAMP_CASES
    )


def test_epoch_seconds_floors_fractional_seconds(evaluate):
    expected = {
        text: ts and ts.replace(microsecond=0) for text, ts in TIMESTAMP_CASES.items()
    }
    assert (
        evaluate(timestamp_ntz_from_seconds(epoch_seconds("text")), TIMESTAMP_CASES)
        == expected
    )


def test_dates_are_parsed_strictly(evaluate):
    expected = dict.fromkeys(
        ["2023-02-29", "2023-5-1", " 2023-05-01", "2023-05-01T00", "2023", None]
    )
    expected["2024-02-29"] = date(2024, 2, 29)
    assert evaluate(parse_date("text"), expected) == expected


def test_floor_timestamp_handles_session_time_zone_dst_gap(evaluate):
    floored = evaluate(
        floor_timestamp(F.col("text").cast("timestamp_ntz"), 15),
        ["2023-03-26 03:44:59.9"],
    )
    assert list(floored.values()) == [datetime(2023, 3, 26, 3, 30)]


JSON_ARRAYS = [
    "[]",
    " [ ]\n",
    '[{"a": 1, "a": 2}]',
    "[1, null, [2]]",
    '[{"seal": "x"}]',
    '["]"]',
]
NON_ARRAY_JSON_VALUES = ["{}", "null", "12", '"[]"']
MALFORMED = [
    None,
    "",
    " ",
    "[",
    "[1,]",
    "[1] x",
    "[1]]",
    "[1],[2]",
    "[{}],[{}]",
    "['a']",
    "[NaN]",
    '["a\nb"]',
]
