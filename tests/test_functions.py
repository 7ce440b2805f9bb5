"""Compare column expressions with Python's built-in date, string and numeric handling."""

import itertools
import json
import math
from datetime import UTC, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.functions import documents, geo, numbers, text, times

FAST_SETTINGS = settings(max_examples=8, deadline=None, database=None, derandomize=True)
TIMESTAMP_LISTS = st.lists(
    st.datetimes(datetime(1000, 1, 2), datetime(9999, 12, 30)),
    min_size=50,
    max_size=100,
)
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 999_999)


def evaluate(spark, column_fn, values):
    arrow_table = pa.table({"value": values})
    df = spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def truncate_to_milliseconds(ts):
    return ts.replace(microsecond=ts.microsecond // 1000 * 1000)


@FAST_SETTINGS
@given(TIMESTAMP_LISTS)
def test_export_times_parse_with_and_without_padding(spark, timestamps):
    timestamps = [ts.replace(microsecond=0) for ts in [*timestamps, DST_GAP_TIMESTAMP]]
    padded = [f"{ts:%m/%d/%Y %I:%M:%S %p}" for ts in timestamps]
    unpadded = [
        f"{ts.month}/{ts.day}/{ts.year} {ts.hour % 12 or 12}:{ts:%M:%S %p}"
        for ts in timestamps
    ]
    assert evaluate(spark, times.parse_export_time, padded + unpadded) == timestamps * 2


def test_export_times_around_noon_and_midnight(spark):
    inputs = [
        "03/11/2024 12:05:00 AM",
        "03/11/2024 12:05:00 PM",
        "03/11/2024 13:05:00 PM",
        "2/29/2023 1:00:00 AM",
    ]
    expected = [datetime(2024, 3, 11, 0, 5), datetime(2024, 3, 11, 12, 5), None, None]
    assert evaluate(spark, times.parse_export_time, inputs) == expected


@FAST_SETTINGS
@given(TIMESTAMP_LISTS, st.integers(-1439, 1439))
def test_iso_times_are_converted_to_utc(spark, timestamps, offset_minutes):
    aware_timestamps = [
        ts.replace(tzinfo=timezone(timedelta(minutes=offset_minutes)))
        for ts in timestamps
    ]
    expected = [
        truncate_to_milliseconds(ts.astimezone(UTC).replace(tzinfo=None))
        for ts in aware_timestamps
    ]
    assert (
        evaluate(
            spark, times.parse_iso_time, [ts.isoformat() for ts in aware_timestamps]
        )
        == expected
    )


@FAST_SETTINGS
@given(TIMESTAMP_LISTS)
def test_formatting_and_truncation_preserve_wall_clock_time(spark, timestamps):
    timestamps = [*timestamps, DST_GAP_TIMESTAMP]
    formatted = [f"{ts.isoformat(timespec='milliseconds')}Z" for ts in timestamps]
    assert evaluate(spark, times.format_iso_time, timestamps) == formatted
    truncated = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert (
        evaluate(
            spark, lambda column: times.from_hours(times.to_hours(column)), timestamps
        )
        == truncated
    )


def test_timestamp_literal_with_offset_is_converted_to_utc(spark):
    assert spark.range(1).select(
        times.timestamp_ntz_literal("2024-09-01T00:00:00-05:00")
    ).first()[0] == datetime(2024, 9, 1, 5)


def test_rounding_ties_tolerate_floating_point_error(spark):
    ties = [20.125, 20.135, 20.124999999999996, -20.125]
    assert evaluate(spark, lambda x: numbers.round_half_even(x, 2), ties) == [
        20.12,
        20.14,
        20.12,
        -20.12,
    ]
    assert evaluate(spark, lambda x: numbers.round_half_up(x, 2), ties) == [
        20.13,
        20.14,
        20.13,
        -20.13,
    ]


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, numbers.is_finite, values) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_deletion_variants_returns_all_subsequences_within_max_deletions(spark):
    words = ["", "Ñ", "AAB", "PEÑÓN🌡"]
    expected = [
        {
            "".join(chars)
            for deletions in range(3)
            for chars in itertools.combinations(word, max(len(word) - deletions, 0))
        }
        for word in words
    ]
    assert (
        list(
            map(
                set,
                evaluate(spark, lambda word: text.deletion_variants(word, 2), words),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("a", "b", "degrees"),
    [
        ((0, 179.5), (0, -179.5), 1),
        ((90, 0), (90, 120), 0),
        ((10, 20), (-10, -160), 180),
        ((89, 0), (89, 180), 2),
    ],
)
def test_distance_across_antimeridian_and_poles(spark, a, b, degrees):
    distance = geo.distance_km(geo.point(*map(F.lit, a)), geo.point(*map(F.lit, b)))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        6371 * math.radians(degrees), abs=1e-9
    )


def test_parse_json_object_requires_single_complete_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"b": {"x": 1, "x": 2}}']
    # Deliberately invalid input, some of it crafted to close the parser's JSON wrapper early.
    invalid = [
        None,
        "",
        "null",
        "1",
        "[{}]",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 01}',
        '{"a": 1,}',
        '{"b": "\\x"}',
        '{"b": "\n"}',
        '{"a": tru}',
        '{}],"end":true}',
        '{}],"x":[1',
    ]
    parsed = evaluate(
        spark,
        lambda value: documents.parse_json_object(value, ["a"]).isNotNull(),
        valid + invalid,
    )
    assert dict(zip(valid + invalid, parsed)) == {
        **dict.fromkeys(valid, True),
        **dict.fromkeys(invalid, False),
    }


def test_type_names(spark):
    cases = [
        ("12", "string"),
        (12, "number"),
        (10**40, "number"),
        (1e-7, "number"),
        (True, "bool"),
        (None, "null"),
        ([1], "array"),
        ({"$oid": "ab" * 12}, "objectId"),
        ({"$oid": "AB" * 12}, "object"),
        ({"$oid": int("1" * 24)}, "object"),
        ({"$oid": "ab" * 12, "x": 1}, "object"),
        ({"$date": "2024-02-29T00:00:00.250Z"}, "date"),
        ({"$date": "2023-02-29T00:00:00Z"}, "object"),
    ]
    inputs = [json.dumps({"a": value}) for value, _ in cases] + ['{"A": 1}']
    names = evaluate(
        spark,
        lambda value: documents.type_name(
            documents.parse_json_object(value, ["a"])["a"]
        ),
        inputs,
    )
    assert names == [name for _, name in cases] + [None]
