"""Tests that compare Spark column functions with plain Python results."""

from __future__ import annotations

import csv
import io
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    exists,
    lit,
    raise_error,
    struct,
    transform,
    when,
)

from tests.support import at, evaluate_column_function
from zoneload.functions import cells, csv_text, dates, names, scoring

bulk_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def assert_column_results(
    spark, function, expected: dict, input_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, list(expected), input_type),
            )
        )
        == expected
    )


def test_parses_numbers_and_counts(spark):
    numbers = {
        "007": 7,
        "-2": -2,
        "+4": 4,
        "2.5": 2.5,
        ".5": 0.5,
        "5.": 5,
        "1E3": 1000,
        " 8 ": 8,
    }
    numbers["12345678901"] = 12345678901
    invalid = [
        "x",
        "12f",
        "1d",
        "inf",
        "NaN",
        "1,200",
        "28.6N",
        "1e999",
        "0x10",
        "3\n",
        "\t3",
        "٣",
        ".",
        "-",
        "",
        None,
    ]
    assert_column_results(spark, cells.parse_number, numbers | dict.fromkeys(invalid))
    assert_column_results(spark, cells.parse_count, numbers | dict.fromkeys(invalid, 0))


def test_parses_every_leap_year_date_in_every_format(spark):
    date_formats = [
        "{0:%d-%m-%Y}",
        "{0.day}/{0.month}/{0.year}",
        "{0:%d.%m.%Y} 10:30",
        "{0.day}-{0:%b}-{0.year}",
        "  {0.year}-{0.month}-{0.day}T00:00:00",
        "{0:%d-%m-%y}",
        "{0.day}/{0.month}/{0:%y} ",
    ]
    days = [date(2024, 1, 1) + timedelta(n) for n in range(366)]
    assert_column_results(
        spark,
        cells.parse_day,
        {fmt.format(day): day for day in days for fmt in date_formats},
    )


def test_parse_day_handles_edge_cases_and_invalid_dates(spark):
    days = {
        "9-SEP-2024": date(2024, 9, 9),
        "1-1-99": date(2099, 1, 1),
        "01-01-1970": date(1970, 1, 1),
    }
    invalid = [
        "31-02-2025",
        "29-02-2025",
        "31-Apr-2025",
        "03-25-2025",
        "00-00-0000",
        "01-01-0000",
        "45719",
        "Mar 2025",
        "1.2.25",
        "1-2/2025",
        "2025/1/2",
        "1-Sept-2024",
        "1-Xyz-2024",
        "1-2-20255",
        "1-2-2025x",
        "1-2-2025\n",
        "",
        None,
    ]
    assert_column_results(spark, cells.parse_day, days | dict.fromkeys(invalid))


def test_month_names_and_utc_days(spark):
    assert_column_results(
        spark,
        dates.month_name,
        {date(2025, 3, 1): "March", None: None, date(1970, 12, 31): "December"},
        "date",
    )
    timestamps = {
        at("2025-03-01T23:59:59"): date(2025, 3, 1),
        at("1969-12-31T23:59:59.5"): date(1969, 12, 31),
    }
    assert_column_results(spark, dates.utc_day, timestamps, "timestamp")


def test_parses_pincodes(spark):
    valid = ["110001", "110001.0", "110 001", "PIN-110001", " 110001 "]
    invalid = ["PIN. 110001", "11001", "1100011", "110O01", "١١٠٠٠١", "", None]
    assert_column_results(
        spark,
        cells.feed_pincode,
        dict.fromkeys(valid, "110001") | dict.fromkeys(invalid),
    )
    assert_column_results(
        spark,
        cells.directory_pincode,
        {" 0042.0 ": "0042", "110 001": None, "PIN-110001": None, ".5": None},
    )
    assert_column_results(
        spark,
        cells.embedded_pincode,
        {"ward 8, 839925": "839925", "12345678": "123456", "417 209": None},
    )


def test_normalises_state_and_district_names(spark):
    states = {
        "WESTBENGAL": "West Bengal",
        "\tselect\N{NO-BREAK SPACE}": None,
        "jammu & kashmir": "Jammu and Kashmir",
        "Jammu and Kashmir": "Jammu And Kashmir",
        "Orissa State": "Orissa State",
        "None": None,
        "NONE": "None",
        "\N{EM SPACE}": None,
    }
    assert_column_results(spark, names.clean_state, states)
    districts = {
        "JANJGIR-CHAMPA": "Janjgir-Champa",
        "leh (ladakh)": "Leh (Ladakh)",
        "namakkal *": "Namakkal",
    }
    assert_column_results(spark, names.clean_district, districts)


@bulk_settings
@given(
    st.lists(
        st.text("abXYéÉñß 1-.'(&$\\\t\n\N{NO-BREAK SPACE}"), min_size=100, max_size=100
    )
)
def test_tidy_name_matches_python_title_case(spark, texts):
    assert evaluate_column_function(spark, names.tidy_name, texts) == [
        text.strip().title() or None for text in texts
    ]


def test_long_values_are_not_truncated(spark):
    long_text = "Queue At Counter " * 30_000
    assert_column_results(
        spark,
        names.tidy_name,
        {long_text + "End": long_text + "End", long_text + "END": long_text + "End"},
    )
    assert_column_results(spark, cells.parse_number, {"1" * 200_000 + "x": None})
    field = 'say "so",\n' * 100_000
    assert_column_results(
        spark,
        lambda column: csv_text.split_fields(csv_text.join_fields(array(column))),
        {field: [field]},
    )


def parse_csv_text(text):
    return transform(csv_text.split_records(text), csv_text.split_fields)


@bulk_settings
@given(
    st.lists(
        st.lists(st.sampled_from(["a", " ", ",", '"', '""', "\n", "\r\n"])).map(
            "".join
        ),
        min_size=100,
    )
)
def test_csv_parsing_matches_python_csv_module(spark, texts):
    def validate_and_parse(text):
        has_open_quote = exists(csv_text.split_records(text), csv_text.has_open_quote)
        return struct(
            has_open_quote,
            csv_text.fits_field_count(text, lit(2)),
            when(~has_open_quote, parse_csv_text(text)),
        )

    for text, (has_open_quote, fits_field_count, records) in zip(
        texts, evaluate_column_function(spark, validate_and_parse, texts)
    ):
        *expected, last_record = filter(
            None, csv.reader(io.StringIO(text + "\nend", newline=""))
        )
        assert has_open_quote == (last_record != ["end"])
        assert records == (None if has_open_quote else expected)
        assert fits_field_count == (
            not has_open_quote and all(len(record) <= 2 for record in expected)
        )


@bulk_settings
@given(st.lists(st.lists(st.text('a ,"\r\né'), min_size=1, max_size=4), min_size=50))
def test_csv_fields_round_trip(spark, records):
    round_trip = evaluate_column_function(
        spark,
        lambda fields: parse_csv_text(csv_text.join_fields(fields)),
        records,
        "array<string>",
    )
    assert round_trip == [[fields] for fields in records]


def test_join_fields_skips_per_field_quoting_for_plain_records(spark, monkeypatch):
    monkeypatch.setattr(
        csv_text, "_quote", lambda field: raise_error(field).cast("string")
    )
    expected = {
        ("a", " é"): "a, é",
        (None, "b", ""): ",b,",
        (None, None): ",",
        (None,): '""',
        (): '""',
        None: None,
    }
    assert_column_results(spark, csv_text.join_fields, expected, "array<string>")


def test_join_fields_uses_minimal_quoting(spark):
    expected = {("a", f"b{char}", None): f'a,"b{char}",' for char in ",\r\n"} | {
        ('"',): '"' * 4
    }
    assert_column_results(spark, csv_text.join_fields, expected, "array<string>")


def test_bare_carriage_return_is_not_a_record_separator(spark):
    expected = {
        "a\rb\nc": ["a\rb", "c"],
        "a\r\r\n\r\nb\r": ["a\r", "b\r"],
        'a\n"b\nc"\nd': ["a", '"b\nc"', "d"],
    }
    assert_column_results(
        spark, csv_text.split_records, expected | {"": [], None: None}
    )


def test_month_weights(spark):
    assert_column_results(
        spark,
        scoring.month_weight,
        {"Nov": 0.75, "November": 0.75, "May": 0.13, "november": 1.0, "Sept": 1.0},
    )


def test_tier_bounds_are_inclusive(spark):
    tiers = {
        3.0: "Extreme",
        2.999: "Critical",
        2.0: "Critical",
        1.0: "High",
        0.999: "Moderate",
        -5.0: "Moderate",
    }
    assert_column_results(spark, scoring.severity, tiers | {None: None}, "double")
    assert_column_results(
        spark,
        lambda z: scoring.marker_style(z)["label"],
        {3.0: "Underserved", 0.0: "Well Served"},
        "double",
    )


def test_index_is_rounded_half_to_even(spark):
    assert_column_results(
        spark,
        scoring.round_index,
        {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, -60.916: -60.92},
        "double",
    )


@pytest.mark.parametrize("largest", [0.0, -0.5])
def test_index_is_null_when_max_z_score_is_not_positive(spark, largest):
    assert_column_results(
        spark,
        lambda z: scoring.criticality_index(z, lit(largest)),
        {-1.0: None},
        "double",
    )
