"""Read CSV exports whose column order and optional columns vary between files.

Spark's CSV reader applies one schema to all files in a read. This module instead joins each record to its own file's
layout, so any number of files and layouts load in one scan, and large files are still split across tasks.
Only files with quoted line breaks are unsplittable; those are read with Spark's multi-line CSV reader.
"""

import os
import re
from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, evaluate_once
from tillwise.functions.parsing import csv_fields, parse_as
from tillwise.operators.bounded import broadcast_if_small, is_small
from tillwise.operators.skew import Blocks
from tillwise.schemas import LINE_TYPES
from tillwise.sources.storage import Location, list_data_files, qualify_path
from tillwise.sources.tables import staged

REQUIRED_COLUMNS = ("card_code", "ticket_id", "transaction_date", "sales_eur")
# Header aliases that take precedence over the column's own name when present in a file.
PREFERRED_HEADERS = {"channel": "store_type_app"}
EXPORT_FILE_GLOB = "*.[cC][sS][vV]"

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,]*+),)*+"{_QUOTED_TEXT_PATTERN}\z'
)
_LINE_BREAK_PATTERN = r"\r\n?|\n"
_VALID_RECORD_PATTERN = (
    rf'^(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!")[^,\r\n]*+)(?:,|\z))*+\z'
)


def read_export_folder(spark: SparkSession, folder: Location) -> DataFrame:
    """Recursively read a folder's CSV files as raw records, numbered across files in path order.

    A quoted field may span any number of lines. An unclosed quote invalidates only its own line.
    """
    lines = spark.read.text(
        os.fspath(folder), pathGlobFilter=EXPORT_FILE_GLOB, recursiveFileLookup=True
    )
    records = _with_file_position(lines, "value")
    # Safe to collect: this is a subset of the paths that Spark has already listed on the driver.
    unsplittable = [
        row.path
        for row in records.filter(_has_unclosed_quote())
        .select("path")
        .distinct()
        .collect()
    ]
    if unsplittable:
        records = records.filter(~F.col("path").isin(unsplittable)).union(
            _read_multiline_files(spark, unsplittable)
        )

    splits = records.groupBy("path", "split_start").agg(
        F.max("record_id").alias("last_id"),
        F.sum(F.count("*"))
        .over(Window.orderBy("path", "split_start"))
        .alias("last_record_no"),
    )
    root = (
        urlsplit(qualify_path(spark, folder), allow_fragments=False).path.rstrip("/")
        + "/"
    )
    return (
        records.join(
            broadcast_if_small(staged(splits, "export-splits")), ["path", "split_start"]
        )
        .filter(F.col("record_text") != "")
        .select(
            (F.col("last_record_no") - (F.col("last_id") - F.col("record_id"))).alias(
                "record_no"
            ),
            F.substr("path", F.instr("path", root) + len(root)).alias("file_name"),
            "record_text",
        )
    )


def list_skipped_files(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the ``path`` of each file that ``read_export_folder`` skips."""
    return (
        list_data_files(spark, folder)
        .filter(~F.lower("path").endswith(".csv"))
        .select("path")
    )


def _read_multiline_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read raw records from files with quoted line breaks, one task per file.

    With a single-field schema, the reader puts every wider record in the corrupt-record column, unparsed. This
    handles all layouts in one read and preserves the raw text for quarantine.
    """
    parsed = spark.read.csv(
        [re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path) for path in paths],
        "only_field string, unparsed string",
        multiLine=True,
        escape='"',
        columnNameOfCorruptRecord="unparsed",
    )
    requoted = F.concat(
        F.lit('"'), F.replace("only_field", F.lit('"'), F.lit('""')), F.lit('"')
    )
    # The raw text may still include the file's byte order mark and a trailing line terminator.
    text = F.regexp_replace(F.coalesce("unparsed", requoted), r"^\x{FEFF}|\r?\n?\z", "")
    return _with_file_position(
        parsed,
        F.explode(
            F.when(text.rlike(_VALID_RECORD_PATTERN), F.array(text)).otherwise(
                F.split(text, _LINE_BREAK_PATTERN)
            )
        ),
    )


def _with_file_position(scan: DataFrame, text: ColumnOrName) -> DataFrame:
    """Add each record's path, split offset and ID. Staging materializes the IDs, which are consecutive per split."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    records = scan.select(path, "_metadata.file_block_start", text).toDF(
        "path", "split_start", "record_text"
    )
    return staged(
        records.withColumn("record_id", F.monotonically_increasing_id()),
        "export-records",
    )


def _has_unclosed_quote() -> Column:
    return F.col("record_text").contains('"') & F.col("record_text").rlike(
        _UNCLOSED_QUOTE_PATTERN
    )


def parse_exports(
    records: DataFrame, header_aliases: Mapping[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split export records into typed product lines and rejected records with a ``reason``.

    A file's first record is its header. Files missing a required column are rejected entirely, header included.
    Records with an unclosed quote or more fields than the header are also rejected. Missing values become null.
    ``header_aliases`` maps column names to alternative headers that take precedence.
    """
    layouts = staged(
        _infer_file_layouts(records, PREFERRED_HEADERS | dict(header_aliases or {})),
        "export-layouts",
    )
    reason = (
        F.when(
            F.col("missing") != "", F.concat(F.lit("file lacks columns: "), "missing")
        )
        .when(_has_unclosed_quote(), "unclosed quote")
        .when(F.size("fields") > F.col("n_fields"), "more fields than the header")
    )
    validated = (
        _join_layouts(records, layouts)
        .withColumn("fields", evaluate_once(csv_fields("record_text")))
        .withColumn("reason", reason)
    )
    raw_values = F.transform(
        "positions", lambda position: F.nullif(F.get("fields", position), F.lit(""))
    )
    typed_columns = (
        parse_as(F.col("texts")[i], dtype).alias(name)
        for i, (name, dtype) in enumerate(LINE_TYPES.items())
    )
    lines = (
        validated.filter(
            F.col("reason").isNull() & (F.col("record_no") != F.col("header_no"))
        )
        .withColumn("texts", raw_values)
        .select("record_no", "file_name", *typed_columns)
    )
    rejected = validated.filter(F.col("reason").isNotNull()).select(
        "record_no", "file_name", "record_text", "reason"
    )
    return lines, rejected


def _join_layouts(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Join records to their file layouts, broadcasting if small and otherwise using a skew-aware shuffle join."""
    if is_small(layouts):
        return records.join(F.broadcast(layouts), "file_name")
    return Blocks.measure(records, "file_name", "record_no").look_up(records, layouts)


def _infer_file_layouts(
    records: DataFrame, header_aliases: Mapping[str, str]
) -> DataFrame:
    """Return each file's header position, field count, missing required columns and column indexes (-1 if absent)."""

    def get_column_index(name: str) -> Column:
        position = F.array_position("headings", name)
        if name in header_aliases:
            position = F.coalesce(
                F.nullifzero(F.array_position("headings", header_aliases[name])),
                position,
            )
        return (position - 1).cast("int")

    headers = records.groupBy("file_name").agg(
        F.min("record_no").alias("header_no"),
        F.min_by("record_text", "record_no").alias("header"),
    )
    return headers.withColumn("headings", csv_fields("header")).select(
        "file_name",
        "header_no",
        F.size("headings").alias("n_fields"),
        F.concat_ws(
            ", ",
            *(F.when(get_column_index(name) < 0, name) for name in REQUIRED_COLUMNS),
        ).alias("missing"),
        F.array(*map(get_column_index, LINE_TYPES)).alias("positions"),
    )
