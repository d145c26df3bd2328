import math
import random
import re
import struct
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flagfall.functions.csv_fields import field_value, split_fields, infer_value_type
from flagfall.functions.fences import quantile_position
from flagfall.functions.numbers import double_as_text, parse_number
from flagfall.functions.times import (
    day_name,
    from_wall_seconds,
    hour_start,
    month_name,
    parse_time,
    seconds_between,
    wall_seconds,
)
from tests.awkward_data import TIMESTAMP_CASES
from tests.builders import make_df


def evaluate_expression(spark, expression, data_type, values) -> list:
    """Evaluate an expression on column `x` for each of `values` and return the results in order."""
    return [
        result
        for (result,) in make_df(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def reference_parse_timestamp(text: str) -> datetime | None:
    match = re.match(
        r"(\d{4})-(\d\d?)-(\d\d?)[ T](\d\d?):(\d\d?):(\d\d?)", text, re.ASCII
    )
    try:
        return datetime(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def test_parse_time_handles_valid_and_invalid_timestamps(spark):
    assert (
        dict(
            zip(
                TIMESTAMP_CASES,
                evaluate_expression(spark, parse_time("x"), "string", TIMESTAMP_CASES),
            )
        )
        == TIMESTAMP_CASES
    )


def test_parse_time_fast_path_matches_reference_parser(spark):
    # Fuzz valid timestamps by replacing or moving a few characters, preserving their length.
    rng, timestamps = random.Random(1), []
    for _ in range(20_000):
        characters = list(
            rng.choice(
                ["2023-01-31 10:20:30", "2023-1-1 1:1:1+1:30", "0001-1-1T1:2:3.4567"]
            )
        )
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(19)
            del characters[position]
            characters.insert(
                rng.choice([position, rng.randrange(19)]), rng.choice("0159 -+:.TZ\t")
            )
        timestamps.append("".join(characters))
    assert evaluate_expression(spark, parse_time("x"), "string", timestamps) == [
        reference_parse_timestamp(text) for text in timestamps
    ]


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = datetime(2023, 3, 12, 2, 30, 15)
    timestamps_df = make_df(
        spark,
        [(datetime(2023, 3, 12, 1), dst_gap_ts)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    row = timestamps_df.select(
        seconds_between("a", "b"), from_wall_seconds(wall_seconds("b")), hour_start("b")
    ).first()
    assert tuple(row) == (5415, dst_gap_ts, datetime(2023, 3, 12, 2))


def test_day_and_month_names(spark):
    assert evaluate_expression(spark, day_name("x"), "int", [1, 7, 0, 8, None]) == [
        "Sunday",
        "Saturday",
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, month_name("x"), "int", [3, 5, 12, 13]) == [
        "March",
        "May",
        "December",
        None,
    ]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "bigint",
            {
                " +4 ": 4,
                "-0": 0,
                "4.0": None,
                "1e2": None,
                "9223372036854775808": None,
                "\t4": None,
            },
        ),
        (
            "double",
            {
                " 1e2": 100.0,
                ".5": 0.5,
                "2.": 2.0,
                "NaN": None,
                "inf": None,
                "1d": None,
                "$9": None,
                ".": None,
            },
        ),
    ],
)
def test_parse_number_accepts_only_plain_numeric_literals(spark, data_type, expected):
    assert evaluate_expression(
        spark, parse_number("x", data_type), "string", expected
    ) == list(expected.values())


def test_formats_doubles_as_strings(spark):
    expected = {
        1.0: "1.0",
        0.0: "0.0",
        -12.35: "-12.35",
        0.001: "0.001",
        1e-4: "1.0E-4",
        1.25e7: "1.25E7",
        2e23: "2.0E23",
        -1e100: "-1.0E100",
        math.nan: "NaN",
        -math.inf: "-Infinity",
        None: None,
    }
    assert evaluate_expression(spark, double_as_text("x"), "double", expected) == list(
        expected.values()
    )


def test_doubles_use_shortest_round_trip_representation(spark):
    rng = random.Random(2)
    values = [
        float(f"{rng.randrange(1, 10 ** rng.randint(1, 16))}e{rng.randint(-40, 40)}")
        for _ in range(3000)
    ]
    values += [2.0**power for power in range(-20, 80)]
    values += [
        value
        for _ in range(1000)
        if math.isfinite(value := struct.unpack("d", rng.randbytes(8))[0])
    ]
    for value, text in zip(
        values, evaluate_expression(spark, double_as_text("x"), "double", values)
    ):
        assert float(text) == value
        digits, min_digits = (
            len(Decimal(number).normalize().as_tuple().digits)
            for number in (text, repr(value))
        )
        assert digits == min_digits


@pytest.mark.parametrize("fraction", ["0", "0.07", "0.4", "0.6", "1"])
def test_quantile_positions_are_exact(spark, fraction):
    sizes = [*range(1, 300), 10**12]
    expected = [max(math.ceil(Fraction(fraction) * size), 1) for size in sizes]
    assert (
        evaluate_expression(
            spark, quantile_position("x", float(fraction)), "bigint", sizes
        )
        == expected
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.tuples(st.text('a1 ,"é\\'), st.booleans()), min_size=1), min_size=5
    )
)
def test_csv_fields_round_trip(spark, records):
    def serialize_field(text: str, always_quote: bool) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if always_quote or set(text) & set(',"')
            else text
        )

    lines = [
        ",".join(serialize_field(*field) for field in record) for record in records
    ]
    fields = F.transform(split_fields("x"), lambda field: field_value(field))
    assert evaluate_expression(spark, fields, "string", lines) == [
        [text or None for text, _ in record] for record in records
    ]


def test_infers_value_types(spark):
    expected = {
        "-7": "integer",
        "1e3": "double",
        "NaN": "double",
        " 1": "string",
        "2023-03-12 02:30:00": "timestamp",
        "2023-02-30 10:00:00": "string",
        "2023-1-1 10:00:00": "string",
        None: None,
    }
    assert evaluate_expression(
        spark, infer_value_type("x"), "string", expected
    ) == list(expected.values())
