"""Strict parsers for string columns in raw exports. Malformed input returns null, even in ANSI mode."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column

# Spark's casts also accept 'NaN', '1d', hexadecimal and trailing text, so validate the format first.
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
# Capture groups: sign, integer digits, fractional digits, exponent.
DECIMAL_PATTERN = r"^ *([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))? *\z"
# Fast path for common formats, which need no further validation. This halves the parsing cost.
PLAIN_DECIMAL_PATTERN = r"^[0-9.]{1,18}+\z"
PLAIN_INTEGER_PATTERN = r"^-?[1-9]\d*+\z"
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

MAX_CODE_DIGITS = 38


def us_date(text: ColumnOrName) -> Column:
    """Parse a valid date in M/D/YYYY format, with or without leading zeros."""
    text = as_column(text)
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    return F.when(
        text.rlike(US_DATE_PATTERN),
        F.concat_ws("-", F.substring(text, -4, 4), month_and_day).try_cast("date"),
    )


def iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in YYYY-MM-DD format."""
    text = as_column(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a finite double with optional sign, decimal point, exponent and surrounding spaces."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), number).when(
        text.rlike(DECIMAL_PATTERN) & (F.abs(number) < math.inf), number
    )


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse a raw string as a ``date``, ``double``, ``int``, ``bigint`` or ``string``."""
    text = as_column(text)
    if data_type == "date":
        return us_date(text)
    if data_type == "double":
        return decimal_number(text)
    if data_type in ("int", "bigint"):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    return text


def is_missing(value: ColumnOrName) -> Column:
    """Check whether a value of any type is null or an empty string."""
    return F.coalesce(as_column(value).cast("string"), F.lit("")) == ""


def contains_any(text: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Check whether the lowercased text contains any of the substrings. Returns false for null."""
    lowercased = F.lower(text)
    return as_column(text).isNotNull() & reduce(
        or_, map(lowercased.contains, substrings), F.lit(False)
    )


def canonical_code(text: ColumnOrName) -> Column:
    """Normalise an ID that a spreadsheet may have padded or reformatted as a number.

    ``' 77.0 '`` becomes ``'77'`` and ``'-4.25E+3'`` becomes ``'-4250'``. The decimal point is shifted in the string,
    never via a double, so long IDs lose no precision. Non-numeric IDs are only trimmed; blanks become null.
    """
    code = F.nullif(F.trim(text), F.lit(""))
    # Higher-order function lambdas are interpreted, which keeps this large, rarely needed expression out of codegen.
    normalised = F.transform(F.array(code), _integer_part)[0]
    return F.when(
        ~code.rlike(PLAIN_INTEGER_PATTERN) & code.rlike(DECIMAL_PATTERN), normalised
    ).otherwise(code)


def _integer_part(number: Column) -> Column:
    sign, integer, fraction, exponent = (
        F.regexp_extract(number, DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.regexp_replace(F.concat(integer, fraction), "^0+", "")
    width = (
        F.length(digits)
        - F.length(fraction)
        + F.coalesce(exponent.try_cast("double"), F.lit(0.0))
    )
    return (
        F.when((digits == "") | (width <= 0), "0")
        .when(width > MAX_CODE_DIGITS, number)
        .otherwise(
            F.concat(
                F.replace(sign, F.lit("+")), F.rpad(digits, width.try_cast("int"), "0")
            )
        )
    )


def csv_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into unquoted fields. Unlike ``from_csv``, this preserves the actual field count."""
    record = as_column(record)

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, unquote)).otherwise(
        F.split(record, ",")
    )
