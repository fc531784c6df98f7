"""Ingestion jobs that load, clean and normalise transaction lines."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.cleaning import (
    clean_lines,
    harmonise_lines,
    held_back_lines,
    with_row_numbers,
)
from tillwise.operators.totals import MONTH_COLUMN, filter_month_range
from tillwise.session import run_concurrently
from tillwise.settings import DEFAULT_CALENDAR, SplitCalendar
from tillwise.sources.exports import (
    list_skipped_files,
    parse_exports,
    read_export_folder,
)
from tillwise.sources.storage import Location, resolve_output_folder, write_report
from tillwise.sources.tables import Source, read_table, write_partitions, write_table

__all__ = ["load_export_files", "clean_ticket_lines", "harmonise_replay_lines"]


def read_raw_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read uncleaned ``ticket_lines`` from a raw table, CSV or the output of ``load_export_files``."""
    return with_row_numbers(read_table(spark, source, "ticket_lines"))


def read_export_records(
    spark: SparkSession, source: Source, csv_folder: Location | None
) -> DataFrame:
    """Read records from the CSV files in ``csv_folder`` if given, otherwise from the ``export_records`` table."""
    return (
        read_export_folder(spark, csv_folder)
        if csv_folder
        else read_table(spark, source, "export_records")
    )


def read_clean_lines(
    spark: SparkSession,
    source: Source,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Read and clean ``ticket_lines`` for a date range. Unused columns are pruned, so they are never read or parsed.

    If the table is partitioned by month, as ``clean_ticket_lines`` writes it, partitions outside the range are pruned.
    """
    source_df = read_table(spark, source, "ticket_lines")
    if dict(source_df.dtypes).get(MONTH_COLUMN) == "date":
        source_df = filter_month_range(source_df, first_day, last_day)
    lines_df = clean_lines(source_df)
    date_col = F.col("transaction_date")
    if first_day > date.min:
        lines_df = lines_df.filter(date_col >= first_day)
    return lines_df.filter(date_col <= last_day) if last_day < date.max else lines_df


def load_export_files(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    csv_folder: Location | None = None,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load CSV exports with different schemas into one typed table and quarantine invalid records.

    Reads the files in ``csv_folder`` if given, otherwise the ``export_records`` table. Writes and returns
    ``export_lines``. Rejected records go to ``export_quarantine``, each with a reason, and counts to ``load_report``.
    Non-CSV files in the folder are listed in ``skipped_files``.
    Values are cast but not cleaned; the result can be used as ``ticket_lines`` by the other jobs.
    ``headings`` maps column names to the alternative headers used by an export tool.
    """
    folder = resolve_output_folder(spark, output_dir, "load")
    parsed_df, rejected_df = parse_exports(
        read_export_records(spark, source, csv_folder), headings
    )
    quarantine_metrics = Observation()
    rejected_df = rejected_df.observe(
        quarantine_metrics, F.count("*").alias("n_quarantined")
    )
    lines_df, _ = run_concurrently(
        spark,
        lambda: write_table(parsed_df, folder, "export_lines"),
        lambda: write_table(rejected_df, folder, "export_quarantine"),
    )
    counts = lines_df.agg(
        F.count("*").alias("n_rows"), F.count_distinct("card_code").alias("n_cards")
    ).first()
    metrics = counts.asDict() | quarantine_metrics.get
    if csv_folder:
        metrics["n_skipped_files"] = write_table(
            list_skipped_files(spark, csv_folder), folder, "skipped_files"
        ).count()
    write_report(spark, folder, "load_report", metrics)
    return lines_df


def clean_ticket_lines(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Cast and clean the raw lines, dropping only those without a parseable date.

    Writes and returns ``clean_lines``; ``cleaning_report`` records the dropped row count. The stored table is
    partitioned by ``sales_month``, the first day of the transaction month, which enables partition pruning when it is
    used as ``ticket_lines``. Rows are rebalanced by month, so the file count depends only on data size.
    """
    folder = resolve_output_folder(spark, output_dir, "clean")
    raw_df = read_table(spark, source, "ticket_lines")
    rebalanced_df = (
        clean_lines(raw_df)
        .withColumn(MONTH_COLUMN, F.trunc("transaction_date", "month"))
        .hint("rebalance", MONTH_COLUMN)
    )
    lines_df = write_partitions(
        rebalanced_df, folder, "clean_lines", by=MONTH_COLUMN
    ).drop(MONTH_COLUMN)
    counts = {"n_read": raw_df.count(), "n_kept": lines_df.count()}
    write_report(
        spark,
        folder,
        "cleaning_report",
        counts | {"n_undated": counts["n_read"] - counts["n_kept"]},
    )
    return lines_df


def harmonise_replay_lines(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    calendar: SplitCalendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Parse dates and normalise IDs for lines on or after the split date, regardless of export format.

    Writes and returns ``harmonised_lines``; ``harmonising_report`` records kept and dropped counts and the date range.
    """
    folder = resolve_output_folder(spark, output_dir, "harmonise")
    date_col = F.col("transaction_date")
    dropped_metrics = Observation()
    holdout_metrics = Observation()
    harmonised_df = harmonise_lines(read_raw_lines(spark, source)).observe(
        dropped_metrics,
        F.count_if(date_col.isNull()).alias("n_undated"),
        F.count_if(date_col < calendar.split_date).alias("n_before_split"),
    )
    holdout_df = held_back_lines(harmonised_df, calendar.split_date).observe(
        holdout_metrics,
        F.count("*").alias("n_kept"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
    lines_df = write_table(holdout_df, folder, "harmonised_lines")
    write_report(
        spark, folder, "harmonising_report", holdout_metrics.get | dropped_metrics.get
    )
    return lines_df
