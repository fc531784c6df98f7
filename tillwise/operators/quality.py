"""Data profiling and data quality rules for a delivered dataset."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.errors import DataError
from tillwise.functions.columns import (
    evaluate_once,
    lookup,
    zero_if_null,
    percent,
    named_struct,
)
from tillwise.functions.parsing import canonical_code, is_missing
from tillwise.operators.bounded import (
    collect_at_most,
    hint_sort_merge_join,
    create_small_dataframe,
)
from tillwise.operators.cleaning import (
    AGE_COLUMNS,
    AXE_COLUMNS,
    AXE_SPELLINGS,
    UNKNOWN_GENDER,
    cast_to_declared_type,
)
from tillwise.schemas import AMOUNT_COLUMNS, LINE_TYPES, REQUIRED_LINE_COLUMNS


@dataclass(frozen=True)
class TableRules:
    """Data quality rules for a table: a minimum row count, required columns, and columns with no missing values."""

    min_rows: int = 1
    required: tuple[str, ...] = ()
    filled: tuple[str, ...] = ()


LINE_RULES = TableRules(
    required=REQUIRED_LINE_COLUMNS,
    filled=("row_no", "card_code", "ticket_id", "transaction_date", "sales_eur"),
)


def check_rules(df: DataFrame, rules: TableRules) -> DataFrame:
    """Count rule violations in a single pass, returning one row per rule and column."""
    present = set(df.columns)
    n_rows = F.count("*")
    checks = [("min_rows", "*", n_rows < rules.min_rows)]
    checks += [
        ("required", name, F.lit(name not in present)) for name in rules.required
    ]
    checks += [
        ("filled", name, F.count_if(is_missing(name)) if name in present else n_rows)
        for name in rules.filled
    ]
    structs = (
        named_struct(rule=rule, column_name=name, n_violations=count.cast("long"))
        for rule, name, count in checks
    )
    results = df.agg(F.array(*structs).alias("results")).select(F.inline("results"))
    return results.withColumn("passed", F.col("n_violations") == 0)


def enforce_rules(df: DataFrame, rules: TableRules, table_name: str) -> None:
    """Validate the table and raise a ``DataError`` listing all failed rules, if any."""
    failed_checks = check_rules(df, rules).filter(~F.col("passed"))
    failures = collect_at_most(
        failed_checks, 1 + len(rules.required) + len(rules.filled)
    )
    if failures:
        details = "; ".join(
            f"{row.rule}({row.column_name}): {row.n_violations}" for row in failures
        )
        raise DataError(f"{table_name} breaks its rules: {details}")


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the missing (null or empty) values and the distinct non-missing values in each column."""
    strings = df.select(*(F.col(name).cast("string") for name in columns)).replace(
        "", None
    )
    counts = (
        strings.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("n_missing"),
            F.count("value").alias("n_distinct"),
        )
    )
    column_names = create_small_dataframe(
        df.sparkSession, zip(columns), "column_name string"
    )
    return (
        column_names.join(counts, "column_name", "left")
        .fillna(0)
        .select(
            "column_name",
            "n_rows",
            "n_missing",
            percent("n_missing", "n_rows").alias("pct_missing"),
            "n_distinct",
        )
    )


def lines_overview(raw: DataFrame) -> DataFrame:
    """Return one row with the date range and the counts of raw lines, card codes, ticket ids and duplicate lines."""
    keys = raw.select(
        F.nullif("card_code", F.lit("")).alias("card_code"),
        F.nullif("ticket_id", F.lit("")).alias("ticket_id"),
        cast_to_declared_type(raw, "transaction_date").alias("day"),
        _row_digest([name for name in raw.columns if name != "row_no"]).alias("digest"),
    )
    return keys.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("card_code").alias("n_cards"),
        F.count_distinct("ticket_id").alias("n_tickets"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        (F.count("*") - F.count_distinct("digest")).alias("n_repeated"),
    )


def _row_digest(columns: Sequence[str]) -> Column:
    """Hash a row with SHA-256, so that duplicate detection shuffles 32 bytes instead of the whole row.

    Every value is prefixed with its length, -1 for null, so that different rows never serialise to the same string.
    """
    values = [F.col(name).cast("string") for name in columns]
    parts = [
        part
        for value in values
        for part in (F.coalesce(F.octet_length(value), F.lit(-1)).cast("string"), value)
    ]
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256))


def count_defects(raw: DataFrame) -> DataFrame:
    """Return the count and percentage of raw lines per column and type of defect that cleaning repairs or drops."""
    typed_lines = raw.withColumns(
        {name: cast_to_declared_type(raw, name) for name in LINE_TYPES}
    )
    defects = [
        (name, "typo", F.trim(name).isin(list(AXE_SPELLINGS))) for name in AXE_COLUMNS
    ]
    defects.append(("gender", "sentinel", F.col("gender") == UNKNOWN_GENDER))
    defects += [(name, "missing", is_missing(name)) for name in AGE_COLUMNS]
    defects.append(
        ("transaction_date", "unreadable", F.col("transaction_date").isNull())
    )
    for name in AMOUNT_COLUMNS:
        defects += [
            (name, "unreadable", F.col(name).isNull()),
            (name, "negative", F.col(name) < 0),
        ]
    counts = (
        named_struct(column_name=name, issue=issue, n_rows=F.count_if(cond))
        for name, issue, cond in defects
    )
    return (
        typed_lines.agg(F.array(*counts).alias("counts"), F.count("*").alias("n_lines"))
        .select(F.inline("counts"), "n_lines")
        .select(
            "column_name",
            "issue",
            "n_rows",
            percent("n_rows", "n_lines").alias("pct_rows"),
        )
    )


def axe_spellings(raw: DataFrame) -> DataFrame:
    """Return the normalised product family and the share of lines for each family column and raw spelling."""
    spellings = (
        raw.unpivot([], AXE_COLUMNS, "column_name", "raw_axe")
        .groupBy("column_name", "raw_axe")
        .count()
    )
    trimmed = F.nullif(F.trim("raw_axe"), F.lit(""))
    return spellings.select(
        "column_name",
        "raw_axe",
        F.coalesce(lookup(AXE_SPELLINGS, trimmed), trimmed).alias("axe"),
        F.col("count").alias("n_lines"),
        percent("count", raw.agg(F.count("*")).scalar()).alias("pct_lines"),
    )


def card_code_spellings(raw: DataFrame, profiles: DataFrame) -> DataFrame:
    """Map each raw card code to its canonical code, with that code's spelling count and whether it has a profile."""
    spellings = (
        raw.filter(F.trim("card_code") != "")
        .groupBy(F.col("card_code").alias("raw_code"))
        .agg(F.count("*").alias("n_lines"))
        .withColumn("canonical_code", evaluate_once(canonical_code("raw_code")))
    )
    profiled = profiles.select(
        F.col("card_code").alias("canonical_code"), F.lit(True).alias("has_profile")
    )
    codes = (
        spellings.groupBy("canonical_code")
        .agg(F.count("*").alias("n_spellings"))
        .join(hint_sort_merge_join(profiled), "canonical_code", "left")
        .fillna(False)
    )
    return spellings.join(hint_sort_merge_join(codes), "canonical_code").select(
        "raw_code", "canonical_code", "n_lines", "n_spellings", "has_profile"
    )


def split_overlap(lines: DataFrame, split_date: date) -> DataFrame:
    """Return one row with the line and card counts of the train and test sets, and the number of cards in both."""
    is_train = F.col("transaction_date") < split_date
    per_card = lines.groupBy("card_code").agg(
        F.count_if(is_train).alias("train"), F.count_if(~is_train).alias("test")
    )
    in_train, in_test = (
        F.col("card_code").isNotNull() & (F.col(split) > 0)
        for split in ("train", "test")
    )
    counts = per_card.agg(
        zero_if_null(F.sum("train")).alias("train_lines"),
        zero_if_null(F.sum("test")).alias("test_lines"),
        F.count_if(in_train).alias("train_cards"),
        F.count_if(in_test).alias("test_cards"),
        F.count_if(in_train & in_test).alias("shared_cards"),
    )
    return counts.withColumns(
        {
            f"pct_of_{split}": zero_if_null(percent("shared_cards", f"{split}_cards"))
            for split in ("train", "test")
        }
    )
