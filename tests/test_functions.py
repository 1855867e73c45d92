"""Test column expressions against hand-computed values. All person names are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartloom.functions import dates, json_values, names, numbers, text
from tests.support import at, settings, create_df


def evaluate_expression(spark, schema: str, expression: Column, inputs) -> dict:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return dict(
        zip(
            inputs,
            [
                row[0]
                for row in create_df(spark, schema, rows).select(expression).collect()
            ],
        )
    )


def test_text_number_parses_only_ascii_digits(spark):
    expected = {
        "01234": 1234,
        " 7 ": 7,
        "": 0,
        "  ": 0,
        None: None,
        "9" * 18: 10**18 - 1,
    }
    expected |= dict.fromkeys(
        ["01234-5678", "-1", "+1", "1.0", "1\n", "\t1", "١٢", "9" * 19]
    )
    assert (
        evaluate_expression(
            spark, "t string", numbers.text_number("t", blank=0), expected
        )
        == expected
    )
    assert evaluate_expression(spark, "t string", numbers.text_number("t"), [" "]) == {
        " ": None
    }


def test_text_decimal_parses_without_precision_loss(spark):
    expected = {
        "-0.000001": Decimal("-0.000001"),
        " 12345678.5 ": Decimal("12345678.5"),
    }
    expected |= dict.fromkeys(
        ["123456789", "1.1234567", ".5", "5.", "1,250", "1e3", ""]
    )
    assert (
        evaluate_expression(spark, "t string", numbers.text_decimal("t"), expected)
        == expected
    )


def test_to_whole_amount_rounds_to_cents_before_truncating(spark):
    expected = {
        "20.75": 20,
        "20.999": 21,
        "20.995": 21,
        "20.994": 20,
        "-20.995": -21,
        "-0.5": 0,
        "n/a": None,
    }
    expected["99999999.995"] = 100_000_000
    assert (
        evaluate_expression(spark, "t string", numbers.to_whole_amount("t"), expected)
        == expected
    )


def test_text_date_parses_us_and_iso_formats(spark):
    expected = {
        "7/4/2026": date(2026, 7, 4),
        " 02/29/2000 ": date(2000, 2, 29),
        "2026-07-04": date(2026, 7, 4),
    }
    expected |= {" ": dates.PENDING_DATE_SENTINEL}
    expected |= dict.fromkeys(
        [
            None,
            "02/29/2001",
            "13/01/2026",
            "2026-7-4",
            "7/4/26",
            "0000-01-01",
            "2026-07-04 09:00",
        ]
    )
    assert (
        evaluate_expression(spark, "t string", dates.text_date("t"), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("as_of", "age"),
    [
        (date(2025, 2, 28), "24 Y"),
        (date(2025, 3, 1), "25 Y"),
        (date(2000, 1, 1), "-1 Y"),
    ],
)
def test_format_age_treats_leap_day_birthday_as_march_first(spark, as_of, age):
    expected = {"2/29/2000": age, "unknown": None}
    assert (
        evaluate_expression(spark, "t string", dates.format_age("t", as_of), expected)
        == expected
    )


def test_format_12_hour_time(spark):
    expected = {
        at("2026-03-09 00:00"): "12:00 AM",
        at("2026-03-09 12:30"): "12:30 PM",
        None: None,
    }
    expected[at("1900-01-01 14:05:59.9")] = "2:05 PM"
    assert (
        evaluate_expression(
            spark, "t timestamp_ntz", dates.format_12_hour_time("t"), expected
        )
        == expected
    )


def test_format_us_datetime_preserves_time_in_dst_gap(spark):
    expected = {at("2026-03-08 02:30:00.75"): "03/08/2026 02:30:00"}
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            evaluate_expression(
                spark, "t timestamp_ntz", dates.format_us_datetime("t"), expected
            )
            == expected
        )


def test_decode_ignores_only_case_and_trailing_spaces(spark):
    expected = {"np  ": "New", " NP": " NP", "other": "other", None: None}
    assert (
        evaluate_expression(
            spark, "t string", text.decode("t", {"NP": "New"}), expected
        )
        == expected
    )


PERSON_NAMES = [
    ("van KRAL ", " Ana", "Bo", "Jr"),
    ("Example", None, " ", ""),
    (None, "Ana", None, None),
]


@pytest.mark.parametrize(
    ("style", "expected"),
    [
        (names.strict_name, ["van KRAL ,  Ana", None, None]),
        (lambda: names.strict_name(",", " "), ["van KRAL , Ana Bo", None, None]),
        (names.lenient_name, ["van KRAL ,  Ana", "Example, ", ", Ana"]),
        (names.appointment_name, ["van KRAL  Jr,  Ana, Bo", "Example, ,  ", ", Ana, "]),
        (names.schedule_name, ["van KRAL Jr, Ana, Bo", "Example, ", ", Ana"]),
        (names.directory_name, ["van KRAL,Ana Bo", "Example", "Printed"]),
        (names.credentialed_name, ["Van kral  Jr,  Ana, Bo", "Example, ", None]),
        (names.prescriber_name, ["van KRAL ,  Ana B", "Example", ", Ana"]),
        (names.preparer_name, ["van KRAL , Ana", "Example", ",Ana"]),
    ],
)
def test_name_styles(spark, style, expected):
    schema = "ulname string, ufname string, uminitial string, suffix string, printname string, degreecredentials string"
    assert (
        list(
            evaluate_expression(
                spark,
                schema,
                style(),
                [(*person, "Printed", " ") for person in PERSON_NAMES],
            ).values()
        )
        == expected
    )


def test_json_type_infers_numeric_type_from_notation(spark):
    expected = {
        "7": "integer",
        "-0": "integer",
        "12345678901234567890": "integer",
        '"7"': "string",
        None: None,
    }
    expected |= {
        "20.0": "number",
        "1e2": "number",
        "null": "null",
        "true": "boolean",
        "[]": "array",
        "{}": "object",
    }
    assert (
        evaluate_expression(
            spark,
            "t string",
            json_values.json_type(json_values.parse_json_lossless("t")),
            expected,
        )
        == expected
    )


def test_to_plain_decimal_normalizes_exponents_and_trailing_zeros(spark):
    expected = {
        "20.50": "20.5",
        "100.0": "100",
        "1e2": "100",
        "-1.5E-7": "-0.00000015",
        "1.25e10": "12500000000",
    }
    expected |= {"1.23456789125e9": "1234567891.25", "-0e0": "0"}
    expression = json_values.to_plain_decimal(F.col("t"))
    assert evaluate_expression(spark, "t string", expression, expected) == expected


def test_with_strict_json_accepts_only_a_single_valid_value(spark):
    # Synthetic, deliberately malformed inputs.
    malformed = [
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},"7"]',
        "{}{}",
        '{"a":{"b":1,"b":2}}',
        "{'a':1}",
        "[1,]",
        "NaN",
        "",
        None,
    ]
    df = create_df(
        spark, "t string", [(text,) for text in [' {"a": [1]}\n', "[]", *malformed]]
    )
    parsed_df = json_values.with_strict_json(df, "value", "t").filter(
        "value IS NOT NULL"
    )
    assert [row[0] for row in parsed_df.select(F.to_json("value")).collect()] == [
        '{"a":[1]}',
        "[]",
    ]
