"""Tests for column expressions, using synthetic and deliberately malformed text."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward import to_csv_record
from tests.support import collect_rows
from tillwise.functions.columns import steady_mean, utc_date
from tillwise.functions.distributions import chi_squared_tail
from tillwise.functions.labels import euro_label, percent_gap_label, point_gap_label
from tillwise.functions.parsing import (
    canonical_code,
    csv_fields,
    decimal_number,
    iso_date,
    parse_as,
    us_date,
)
from tillwise.operators.bounded import create_small_dataframe


def evaluate(spark, column_fn, values, kind="string"):
    df = create_small_dataframe(spark, zip(values), f"value {kind}")
    return [
        row["result"]
        for row in collect_rows(df.select(column_fn(F.col("value")).alias("result")))
    ]


def assert_parses(spark, column_fn, valid_cases, invalid_inputs=(), kind="string"):
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert (
        dict(zip(expected, evaluate(spark, column_fn, list(expected), kind)))
        == expected
    )


def test_us_date_requires_valid_date_and_exact_format(spark):
    valid_cases = {
        "07/04/2025": date(2025, 7, 4),
        "7/4/2025": date(2025, 7, 4),
        "2/29/2024": date(2024, 2, 29),
    }
    invalid_inputs = [
        "2/29/2025",
        "13/1/2025",
        "0/1/2025",
        "7/4/25",
        "2025-07-04",
        " 7/4/2025",
        "7/4/2025\n",
        "1/1/0000",
    ]
    assert_parses(
        spark,
        us_date,
        valid_cases,
        [*invalid_inputs, "007/4/2025", "7/4/2025 10:00", "٧/٤/٢٠٢٥", "", None],
    )


def test_iso_date_requires_zero_padding(spark):
    assert_parses(
        spark,
        iso_date,
        {"2025-07-04": date(2025, 7, 4)},
        ["2025-7-4", "2025-02-30", "2025-07-04T00", "2025"],
    )


def test_numbers_must_be_finite_decimals(spark):
    valid_cases = {
        "14.90": 14.9,
        " -3 ": -3.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-2": 0.01,
        "007": 7.0,
    }
    invalid_inputs = [
        "14,90",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "5d",
        "5f",
        "0x1p3",
        "\t5",
        "5\n",
        "1 2",
        ".",
        "-",
        "e5",
    ]
    assert_parses(
        spark,
        decimal_number,
        valid_cases,
        [*invalid_inputs, "1e", "1.2.3", "--1", "", " ", None],
    )


def test_integers_reject_fractions_and_overflow(spark):
    assert_parses(
        spark,
        lambda text: parse_as(text, "int"),
        {"2": 2, " -1 ": -1},
        ["2.0", "3000000000", "two", ""],
    )


def test_canonical_codes(spark):
    valid_cases = {
        "-4.25013E+18": "-4250130000000000000",
        "9007199254740993.0": "9007199254740993",
        " 77 ": "77",
        "+0077.9": "77",
        "-0.5": "0",
        "0e99": "0",
        "1234.5e-2": "12",
        "0.00123e4": "12",
        "9.9e37": "99" + "0" * 36,
        "1e38": "1e38",
        "1e99999999999": "1e99999999999",
        "1e-99999999999": "0",
        " TMP-12 ": "TMP-12",
        ".": ".",
    }
    assert_parses(spark, canonical_code, valid_cases, ["", "  ", None])


@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,22}(\.[0-9]{0,9})?([eE][+-]?1?[0-5])?", fullmatch=True
        ),
        min_size=50,
    )
)
def test_canonical_code_preserves_integer_precision_and_is_idempotent(spark, codes):
    normalised = evaluate(spark, canonical_code, codes)
    assert normalised == [str(int(Decimal(code))) for code in codes]
    assert evaluate(spark, canonical_code, normalised) == normalised


@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=6), min_size=2, max_size=6), min_size=50
    )
)
def test_csv_fields_round_trip(spark, records):
    assert (
        evaluate(spark, csv_fields, [to_csv_record(fields) for fields in records])
        == records
    )


def test_csv_fields_parses_very_long_quoted_text(spark):
    fields = ['a,"b' * 50_000, ""]
    assert evaluate(spark, csv_fields, [to_csv_record(fields)]) == [fields]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 9, 30, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    assert evaluate(spark, utc_date, timestamps, "timestamp") == [
        timestamp.date() for timestamp in timestamps
    ]


def test_steady_mean_is_exact_for_constant_values(spark):
    assert evaluate(spark, steady_mean, [0.1] * 30, "double") == [0.1]


def test_label_formatting(spark):
    assert_parses(
        spark,
        euro_label,
        {1_250_000.0: "1.25M €", 12_500.0: "12.5K €", 125.0: "125 €"},
        [None],
        "double",
    )
    percent_labels = {85.0: "+22.6%", 69.31: "+0.0%", 69.3: "-0.0%"}
    assert_parses(
        spark,
        lambda value: percent_gap_label(value, F.lit(69.31)),
        percent_labels,
        kind="double",
    )
    assert_parses(
        spark,
        lambda baseline: point_gap_label(F.lit(0.18), baseline),
        {0.131: "+4.9 pp", 0.0: "N/A"},
        kind="double",
    )


@pytest.mark.parametrize(
    ("statistic", "degrees", "tail"),
    [
        (3.841459, 1, 0.05),
        (5.991465, 2, 0.05),
        (11.344867, 3, 0.01),
        (15.507313, 8, 0.05),
        (1000, 2, math.exp(-500)),
    ],
)
def test_chi_squared_tail_matches_reference_values(statistic, degrees, tail):
    assert chi_squared_tail(statistic, degrees) == pytest.approx(tail, rel=1e-6, abs=0)


def test_chi_squared_tail_handles_extreme_values():
    assert (
        chi_squared_tail(0, 4),
        chi_squared_tail(1400, 2),
        chi_squared_tail(1e9, 7),
    ) == (1.0, 0.0, 0.0)
