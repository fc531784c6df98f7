"""Cast and clean raw export lines for all downstream jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import evaluate_once
from tillwise.functions.parsing import canonical_code, iso_date, parse_as
from tillwise.schemas import (
    AMOUNT_COLUMNS,
    LINE_TYPES,
    REQUIRED_LINE_COLUMNS,
    require_columns,
)

# Known data quality issues in the export: a misspelt product family and a sentinel value for unknown gender.
AXE_SPELLINGS = {"MAEK UP": "MAKE UP"}
UNKNOWN_GENDER = 99999
UNKNOWN_AGE = "Unknown"

AXE_COLUMNS = ["axe", "first_axe"]
AGE_COLUMNS = ["age_category", "age_generation"]


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Normalise the source row number to a bigint ``row_no`` column.

    Loaded exports call it ``record_no`` and include ``file_name`` metadata, which is dropped. CSV input has it as a string.
    """
    if "row_no" not in df.columns and "record_no" in df.columns:
        df = df.withColumnRenamed("record_no", "row_no").drop("file_name")
    if dict(df.dtypes).get("row_no", "bigint") != "bigint":
        df = df.withColumn("row_no", F.col("row_no").try_cast("bigint"))
    return df


def cast_to_declared_type(df: DataFrame, name: str) -> Column:
    """Cast a string or already parsed column to its declared type. A missing column becomes a typed null."""
    source_type = dict(df.dtypes).get(name)
    target_type = LINE_TYPES[name]
    if source_type is None:
        return F.lit(None).cast(target_type)
    return (
        parse_as(name, target_type)
        if source_type == "string"
        else F.col(name).try_cast(target_type)
    )


def clean_lines(df: DataFrame) -> DataFrame:
    """Cast and clean product lines row by row, without a shuffle.

    Only lines whose date cannot be parsed as month/day/year are dropped; duplicates and lines without a card or ticket
    are kept. Unparseable and negative amounts become 0, empty strings become null, and ``net_spend`` is added. Missing
    optional columns are treated as null. Columns that are already typed are not parsed again, so loaded exports,
    harmonised lines and cleaned lines are all valid input.
    """
    df = with_row_numbers(df)
    require_columns(df, ("row_no", *REQUIRED_LINE_COLUMNS), "ticket_lines")
    dtypes = dict(df.dtypes)
    casts = {
        name: cast_to_declared_type(df, name)
        for name, dtype in LINE_TYPES.items()
        if dtypes.get(name) != dtype
    }
    if "transaction_date" in casts:
        df = df.withColumn(
            "transaction_date", evaluate_once(casts.pop("transaction_date"))
        )
    cleaning_exprs = {name: F.greatest(F.lit(0.0), name) for name in AMOUNT_COLUMNS}
    cleaning_exprs |= {name: F.trim(name) for name in ("card_code", *AXE_COLUMNS)}
    return (
        df.filter(F.col("transaction_date").isNotNull())
        .withColumns(casts)
        .withColumns(cleaning_exprs)
        .replace("", None)
        .replace(AXE_SPELLINGS, subset=AXE_COLUMNS)
        .replace(UNKNOWN_GENDER, None, subset=["gender"])
        .fillna(UNKNOWN_AGE, subset=AGE_COLUMNS)
        .selectExpr("row_no", *LINE_TYPES, "sales_eur - discount_eur AS net_spend")
    )


def training_lines(lines: DataFrame, split_date: date) -> DataFrame:
    """Return the lines dated before ``split_date``."""
    return lines.filter(F.col("transaction_date") < split_date)


def held_back_lines(lines: DataFrame, split_date: date) -> DataFrame:
    """Return the lines dated on or after ``split_date``."""
    return lines.filter(F.col("transaction_date") >= split_date)


def filter_lines_with_card(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``card_code``."""
    return lines.filter(F.col("card_code").isNotNull())


def harmonise_lines(df: DataFrame) -> DataFrame:
    """Normalise dates and IDs across export tools, leaving other string columns unchanged.

    Dates may be month/day/year or ISO. Lines matching neither format are kept with a null date.
    """
    parsed_date = F.coalesce(
        cast_to_declared_type(df, "transaction_date"),
        iso_date(F.col("transaction_date").cast("string")),
    )
    return df.select(
        "row_no",
        canonical_code("card_code").alias("card_code"),
        canonical_code("ticket_id").alias("ticket_id"),
        evaluate_once(parsed_date).alias("transaction_date"),
        "brand",
        "axe",
        "market",
        "channel",
        *AMOUNT_COLUMNS,
    )
