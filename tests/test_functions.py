"""Test column expressions against Python's standard parsers. All malformed input is synthetic."""

import csv
import random
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from curbline.functions import times
from curbline.functions.bands import bucketize, dollar_labels, mile_labels
from curbline.functions.csv_text import split_fields
from curbline.functions.json_text import parse_json, quote_numbers
from curbline.functions.keys import surrogate_key
from curbline.functions.numbers import parse_plain_number
from tests.support import csv_line, create_df, collect_rows, settings

EXPORT = "%m/%d/%Y %I:%M:%S %p"
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)


def apply(spark, column_fn, values, data_type="string"):
    df = create_df(spark, ({"value": value} for value in values), f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))]


def parse_timestamp_strict(text, layout):
    try:
        parsed = datetime.strptime(text, layout)
    except ValueError:
        return None
    return (
        parsed
        if parsed.strftime(layout.replace("%Y", f"{parsed.year:04d}")) == text
        else None
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "not-ansi"])
def any_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


@pytest.mark.parametrize(
    ("parser", "layout"),
    [(times.parse_export_time, EXPORT), (times.parse_iso_time, "%Y-%m-%dT%H:%M:%S")],
)
def test_timestamp_parsing_requires_exact_format(any_mode, parser, layout):
    valid_text = DST_GAP_TIME.strftime(layout)
    replacements = ["", *"0139 /:-+.TZPa\né٣"]
    texts = [
        valid_text[:pos] + first + second + valid_text[pos + length :]
        for pos, length, first, second in product(
            range(len(valid_text) + 1), (1, 2), replacements, replacements
        )
    ]
    texts += [
        valid_text.replace("2024", "0000"),
        valid_text.replace("2024", "0001"),
        "",
    ]
    texts = [text for text in texts if text[19:20] != "."]
    assert apply(any_mode, parser, texts) == [
        parse_timestamp_strict(text, layout) for text in texts
    ]


def test_parses_every_hour_and_month_end(any_mode):
    texts = [
        f"{month:02d}/{day}/{year} {hour:02d}:59:59 {am_pm}"
        for year, month, day in product(
            (1900, 2000, 2023, 2024), range(14), range(28, 33)
        )
        for hour, am_pm in product(range(14), ("AM", "PM"))
    ]
    expected = [parse_timestamp_strict(text, EXPORT) for text in texts]
    assert apply(any_mode, times.parse_export_time, [*texts, None]) == [*expected, None]


def test_iso_parsing_accepts_fractional_seconds_and_rejects_time_zones(spark):
    suffixes = [".5", ".123456789", ".", "Z", ".5+01:00"]
    parsed = apply(
        spark,
        times.parse_time,
        [DST_GAP_TIME.isoformat() + suffix for suffix in suffixes],
    )
    assert [ts and ts.microsecond for ts in parsed] == [
        500_000,
        123_456,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "layout", [times.EXPORT_TIMESTAMP_FORMAT, "dd.MM.yyyy, HH:mm:ss"]
)
@given(
    moments=st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), min_size=30
    )
)
def test_format_parse_round_trip_preserves_wall_clock_time(spark, layout, moments):
    moments = [DST_GAP_TIME, None, *moments]

    def round_trip(ts):
        return times.parse_time(times.format_time(ts, layout), layout)

    expected = [ts and ts.replace(microsecond=0) for ts in moments]
    assert apply(spark, round_trip, moments, "timestamp_ntz") == expected


def test_floor_time_uses_wall_clock_time(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 44, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500),
    ]
    floored = apply(
        spark, lambda ts: times.floor_time(ts, 900), timestamps, "timestamp_ntz"
    )
    assert floored == [DST_GAP_TIME, datetime(1969, 12, 31, 23, 45)]


def test_parses_only_plain_numbers(any_mode):
    valid = ["-12.5", "007", "2147483647", "2147483648"]
    invalid = [
        "",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1e3",
        "1d",
        "NaN",
        "$1",
        "1,200",
        "٣",
        None,
    ]
    nulls = [None] * len(invalid)
    doubles = apply(
        any_mode, lambda text: parse_plain_number(text, DoubleType()), valid + invalid
    )
    integers = apply(
        any_mode, lambda text: parse_plain_number(text, IntegerType()), valid + invalid
    )
    assert doubles == [-12.5, 7, 2**31 - 1, 2**31, *nulls]
    assert integers == [None, 7, 2**31 - 1, None, *nulls]


def test_split_fields_unquotes_csv_values(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(5))) for _ in range(num_fields)]
        for num_fields in rng.choices(range(1, 6), k=500)
    ]
    rows.append(['"' * 50_000, "a," * 50_000])
    lines = [
        csv_line(row, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])) for row in rows
    ]
    assert apply(spark, split_fields, lines) == rows


def test_stray_quotes_are_literal_and_unclosed_quotes_consume_rest_of_line(spark):
    lines = ['a "b" c,d', 'a,"b,c']
    assert apply(spark, split_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]
    assert apply(spark, split_fields, ['a,"']) == [["a", '"']]


def test_parse_json_requires_single_well_formed_value(spark):
    schema = StructType().add("a", "string")
    invalid = [
        *(
            '{"a":"1"',
            '{"a":"1"} x',
            '{"a":"1"}{}',
            '{"a":"1"},{}',
            '{"a":"1"}]',
            '[{"a":"1"}]',
        ),
        *(
            "{'a':'1'}",
            '{"a":"1",}',
            '{"a":"\\q"}',
            '{"a":01}',
            '{"a":1.}',
            '{"a":NaN}',
            "{1:2}",
        ),
        *("", "null", "5", None),
        *(
            '{"a":"1"},null]} junk',
            '{"a":"1"},null],"b":[1',
            '{"a":"1"}}}',
            '{"a":"1"},"value":{}',
        ),
    ]
    parsed = apply(
        spark, lambda t: parse_json(quote_numbers(t), schema), [' {"a" : 1} ', *invalid]
    )
    assert parsed == [{"a": "1"}] + [None] * len(invalid)


def test_unquoted_json_numbers_are_preserved_verbatim(spark):
    schema = StructType().add("text", "string").add("number", "string")
    numbers = ["0.0001", "12345678.50", "1e3", "-0", "9" * 30]
    lines = [
        f'{{"text":": 1, \\": 2, \\\\","list":[3],"number": {number}}}'
        for number in numbers
    ]
    parsed = apply(spark, lambda text: parse_json(quote_numbers(text), schema), lines)
    assert parsed == [{"text": ': 1, ": 2, \\', "number": number} for number in numbers]


def test_bucket_upper_bounds_are_inclusive_except_first(spark):
    edges = (2.5, 10)
    values = [-1.0, 2.49, 2.5, 10.0, 10.01, None]
    labels = apply(
        spark,
        lambda value: bucketize(value, edges, dollar_labels(edges)),
        values,
        "double",
    )
    assert labels == ["<$2.5", "<$2.5", "$2.5-$10", "$2.5-$10", ">$10", ">$10"]
    assert mile_labels((0.5, 1, 3)) == [
        "<0.5 miles",
        "0.5-1 mile",
        "1-3 miles",
        ">3 miles",
    ]
    with pytest.raises(ValueError, match="ascend"):
        bucketize(F.lit(1), (5, 5), "abc")


def test_surrogate_keys_distinguish_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("ab", ""),
        ("a", "b"),
    ]
    df = create_df(spark, ({"x": x, "y": y} for x, y in pairs), "x string, y string")
    assert len(set(collect_rows(df.select(surrogate_key("x", "y"))))) == len(pairs)
