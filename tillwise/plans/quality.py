"""Data quality reports for raw input and completeness checks for a data folder."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwise.errors import DataError
from tillwise.operators import quality
from tillwise.operators.bounded import hint_sort_merge_join, create_small_dataframe
from tillwise.operators.cleaning import held_back_lines
from tillwise.operators.quality import LINE_RULES, TableRules
from tillwise.plans.ingest import read_clean_lines, read_raw_lines
from tillwise.session import run_concurrently
from tillwise.settings import DEFAULT_CALENDAR, SplitCalendar
from tillwise.sources.storage import exists, size_bytes
from tillwise.sources.tables import Source, read_table, get_table_path

__all__ = [
    "raw_column_profile",
    "raw_lines_overview",
    "repair_audit",
    "axe_spellings",
    "validate_ticket_lines",
    "canonical_card_codes",
    "split_overlap",
    "audit_datasets",
]

REQUIRED_DATASETS = (
    "ticket_lines",
    "card_profiles",
    "segment_scaler",
    "segment_centroids",
    "migration_log",
)
OPTIONAL_DATASETS = (
    "persona_names",
    "crm_actions",
    "playbook_entries",
    "migration_rules",
    "persona_cards",
)


def raw_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the missing and distinct values in each raw column, before cleaning."""
    raw = read_raw_lines(spark, source)
    return quality.profile_columns(
        raw, [name for name in raw.columns if name != "row_no"]
    )


def raw_lines_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the raw lines before cleaning: line, card and ticket counts, date range and duplicate count."""
    return quality.lines_overview(read_raw_lines(spark, source))


def repair_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw lines affected by each cleaning rule."""
    return quality.count_defects(read_raw_lines(spark, source))


def axe_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines by raw product family value and its cleaned form, to help detect new misspellings."""
    return quality.axe_spellings(read_raw_lines(spark, source))


def validate_ticket_lines(
    spark: SparkSession,
    source: Source,
    rules: TableRules = LINE_RULES,
    strict: bool = False,
) -> DataFrame:
    """Validate the raw lines and return the result of each rule. In strict mode, any violation fails the job."""
    raw = read_raw_lines(spark, source)
    if strict:
        quality.enforce_rules(raw, rules, "ticket_lines")
    return quality.check_rules(raw, rules)


def canonical_card_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Map each raw card code to its canonical form, reporting merged variants and codes without a profile."""
    raw = read_raw_lines(spark, source)
    return quality.card_code_spellings(raw, read_table(spark, source, "card_profiles"))


def split_overlap(
    spark: SparkSession, source: Source, calendar: SplitCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count lines and cards in the train and test sets. Migration is only observable for cards present in both."""
    return quality.split_overlap(read_clean_lines(spark, source), calendar.split_date)


def audit_datasets(
    spark: SparkSession, source: Source, calendar: SplitCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Check that a folder is ready to serve: its datasets exist and are non-empty, and purchases match profiles.

    The ``card_overlap`` row counts profiled cards with a purchase after the split. Problems are reported, not raised:
    ``all_ok`` is false if any required row is not ``ok``, in which case the CLI exits with a non-zero status.
    """
    datasets = (*REQUIRED_DATASETS, *OPTIONAL_DATASETS)
    n_overlapping, *table_stats = run_concurrently(
        spark,
        partial(_count_overlapping_cards, spark, source, calendar),
        *(partial(_get_table_stats, spark, source, name) for name in datasets),
    )
    stats_by_dataset = dict(zip(datasets, table_stats)) | {
        "card_overlap": (n_overlapping, None)
    }
    all_ok = all(
        n_rows
        for name, (n_rows, _) in stats_by_dataset.items()
        if name not in OPTIONAL_DATASETS
    )
    rows = [
        (
            name,
            name not in OPTIONAL_DATASETS,
            n_rows is not None,
            n_rows,
            size,
            _get_dataset_status(n_rows),
            all_ok,
        )
        for name, (n_rows, size) in stats_by_dataset.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "dataset string, is_required boolean, is_present boolean, n_rows bigint, size_bytes bigint, status string,"
        " all_ok boolean",
    )


def _get_dataset_status(n_rows: int | None) -> str:
    if n_rows is None:
        return "missing"
    return "ok" if n_rows else "empty"


def _get_table_stats(
    spark: SparkSession, source: Source, name: str
) -> tuple[int | None, int | None]:
    for storage_format in ("parquet", "json"):
        if exists(spark, path := get_table_path(source, name, storage_format)):
            # count() needs no columns. A dummy schema skips inference, so a folder without data files reads as empty.
            return spark.read.load(
                path, storage_format, schema="unused int"
            ).count(), size_bytes(spark, path)
    return None, None


def _count_overlapping_cards(
    spark: SparkSession, source: Source, calendar: SplitCalendar
) -> int:
    """Count profiled cards with a purchase after the split, or return 0 if either table cannot be read."""
    try:
        lines = read_clean_lines(spark, source)
        profiles = read_table(spark, source, "card_profiles")
    except (DataError, AnalysisException):
        return 0
    holdout_cards = (
        held_back_lines(lines, calendar.split_date).select("card_code").distinct()
    )
    return profiles.join(
        hint_sort_merge_join(holdout_cards), "card_code", "left_semi"
    ).count()
