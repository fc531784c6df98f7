"""Backfill and incremental refresh jobs for card profiles and segments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import content_digest, zero_if_null
from tillwise.operators import features
from tillwise.operators.bloom import bloom_might_contain
from tillwise.operators.bounded import (
    broadcast_if_small,
    is_small,
    hint_sort_merge_join,
)
from tillwise.operators.cleaning import filter_lines_with_card, clean_lines
from tillwise.operators.model import SegmentModel
from tillwise.operators.partitioning import ByCard, repartition_by_row_count
from tillwise.operators.rollup import month_end_features, period_features
from tillwise.operators.totals import (
    ALL_LINES,
    MONTH_COLUMN,
    TOTAL_KEY,
    filter_month_range,
    monthly_totals,
    collect_months,
)
from tillwise.plans.ingest import read_clean_lines, read_export_records
from tillwise.schemas import FEATURES
from tillwise.settings import DEFAULT_CALENDAR, DEFAULT_VOCABULARY, RetailerVocabulary
from tillwise.sources.exports import parse_exports
from tillwise.sources.feature_store import FeatureStore
from tillwise.sources.models import load_model
from tillwise.sources.stages import compute_table_fingerprints
from tillwise.sources.storage import Location, join_path, resolve_output_folder
from tillwise.sources.tables import Source, staged, write_partitions, write_table
from tillwise.sources.totals_store import TotalsStore

__all__ = ["backfill_monthly_segments", "refresh_features_from_exports"]

MAX_BROADCAST_CARDS = 1_000_000


def backfill_monthly_segments(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    first_month: date = date.min,
    last_month: date = date.max,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
    totals_store: Location | None = None,
) -> DataFrame:
    """Compute each card's features and segment as of the end of each month that has purchases.

    The month bounds accept any day of the month. ``monthly_segments`` is partitioned by ``snapshot_date``; a run
    overwrites and returns the requested months and preserves the others. The lines are shuffled once and aggregated to
    monthly totals. Pass the ``totals_store`` maintained by ``build_monthly_card_totals`` to skip reading the lines.
    """
    model = load_model(spark, source)
    if totals_store is None:
        lines = filter_lines_with_card(read_clean_lines(spark, source)).withColumn(
            MONTH_COLUMN, F.trunc("transaction_date", "month")
        )
        history = filter_month_range(lines, last_month=last_month)
        cards = ByCard.of_lines(history)
    else:
        history = TotalsStore(spark, totals_store).read(last_month=last_month)
        cards = ByCard.of(history)
    months = collect_months(history)
    target_months = [month for month in months if month >= first_month.replace(day=1)]

    def build_profiles(df: DataFrame) -> DataFrame:
        totals = monthly_totals(df, vocabulary) if totals_store is None else df
        # Include one earlier month to get the previous segment for the first target month.
        return month_end_features(totals, months[-len(target_months) - 1 :], vocabulary)

    snapshot_date = F.col(features.FEATURE_SET_COLUMN)
    profiles = staged(cards.apply(build_profiles), "snapshots")
    snapshots = (
        repartition_by_row_count(
            model.assign(features.with_curiosity_score(profiles)),
            profiles.count(),
            "card_code",
        )
        .withColumn(
            "previous_cluster",
            F.lag("cluster_id").over(
                Window.partitionBy("card_code").orderBy(snapshot_date)
            ),
        )
        .withColumnRenamed(features.FEATURE_SET_COLUMN, "snapshot_date")
    )
    if not target_months:
        return snapshots.limit(0)
    is_target_month = F.trunc("snapshot_date", "month").isin(target_months)
    folder = resolve_output_folder(spark, output_dir, "backfill")
    sorted_snapshots = snapshots.filter(is_target_month).sortWithinPartitions(
        "snapshot_date", "card_code"
    )
    return write_partitions(
        sorted_snapshots, folder, "monthly_segments", "snapshot_date", keep_others=True
    ).filter(is_target_month)


def refresh_features_from_exports(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    csv_folder: Location | None = None,
    as_of: date = DEFAULT_CALENDAR.as_of,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Incrementally load new export files into the feature store and reassign every card, matching a full rebuild.

    The ``feature_store`` subfolder is initialised from ``ticket_lines`` and holds monthly totals, so lines are not
    re-read. Files are deduplicated by name and content hash, so different content under a known name counts as a new
    file. Rejected records go to the store's ``quarantine``; a fully rejected file can be resubmitted.
    Writes and returns ``refreshed_profiles``, which reports how each card differs from the baseline.
    """
    folder = resolve_output_folder(spark, output_dir, "refresh")
    model = load_model(spark, source)
    store = FeatureStore(spark, join_path(folder, "feature_store"))
    store.fix_setting("online_words", list(vocabulary.online_words))
    fingerprint = repr(
        (compute_table_fingerprints(spark, source, "ticket_lines"), as_of, vocabulary)
    )

    def build_profiles(totals: DataFrame) -> DataFrame:
        return ByCard.of(totals).apply(
            lambda df: period_features(df, as_of, vocabulary)
        )

    if store.basis_of(0) != fingerprint:
        store.commit(0, "unfinished")
        totals = store.write(
            "totals",
            0,
            _build_monthly_totals(read_clean_lines(spark, source), vocabulary),
        )
        store.write("profiles", 0, build_profiles(totals))
        store.commit(0, fingerprint)

    version = store.latest_version()
    new_totals = _ingest_new_files(
        store, version + 1, read_export_records(spark, source, csv_folder), vocabulary
    )
    is_current = store.basis_of(version) == fingerprint
    if not (is_current and new_totals.isEmpty()):
        totals, changed_cards = store.through("totals", version + 1), staged(
            new_totals.select("card_code").distinct(), "buyers"
        )
        if is_current and is_small(changed_cards, MAX_BROADCAST_CARDS):
            unchanged = store.read("profiles", version).join(
                F.broadcast(changed_cards), "card_code", "left_anti"
            )
            profiles = build_profiles(
                totals.join(F.broadcast(changed_cards), "card_code", "left_semi")
            ).unionByName(unchanged)
        elif is_current:
            # Bloom filter false positives are harmless: those cards are recomputed with the same result.
            should_refresh = bloom_might_contain(changed_cards, "card_code")
            profiles = build_profiles(totals.filter(should_refresh)).unionByName(
                store.read("profiles", version).filter(~should_refresh)
            )
        else:
            profiles = build_profiles(totals)
        version += 1
        store.write("profiles", version, profiles)
        store.commit(version, fingerprint)
    return write_table(
        _compare_to_baseline(store, version, model), folder, "refreshed_profiles"
    )


def _ingest_new_files(
    store: FeatureStore,
    version: int,
    records: DataFrame,
    vocabulary: RetailerVocabulary,
) -> DataFrame:
    """Load files not ingested by an earlier version into ``version``, and return their monthly totals."""
    files = records.groupBy("file_name").agg(
        content_digest("record_text").alias("digest")
    )
    if version > 1:
        files = files.join(
            hint_sort_merge_join(store.through("files", version - 1)),
            files.columns,
            "left_anti",
        )
    files = staged(files, "new-files")
    parsed, rejected = parse_exports(
        records.join(broadcast_if_small(files), "file_name", "left_semi")
    )
    parsed = staged(parsed, "export-lines")
    store.write("quarantine", version, rejected)
    store.write(
        "files",
        version,
        files.join(
            hint_sort_merge_join(parsed.select("file_name").distinct()), "file_name"
        ),
    )
    return store.write(
        "totals", version, _build_monthly_totals(clean_lines(parsed), vocabulary)
    )


def _build_monthly_totals(
    lines: DataFrame, vocabulary: RetailerVocabulary
) -> DataFrame:
    """Compute monthly totals, clustered by card for better compression in files and later shuffles."""
    return (
        ByCard.of_lines(lines)
        .apply(lambda df: monthly_totals(df, vocabulary))
        .sortWithinPartitions(*TOTAL_KEY)
    )


def _compare_to_baseline(
    store: FeatureStore, version: int, model: SegmentModel
) -> DataFrame:
    baseline = model.assign(
        features.with_curiosity_score(store.read("profiles", 0)),
        into="previous_cluster",
    )
    incremental_totals = store.through("totals", version).filter(
        (F.col("version") > 0) & (F.col("dimension") == ALL_LINES)
    )
    added_line_counts = incremental_totals.groupBy("card_code").agg(
        F.sum("n_lines").alias("count")
    )
    change_kind = (
        F.when(F.col("previous_cluster").isNull(), "inserted")
        .when(F.col("count").isNotNull(), "updated")
        .otherwise("carried_over")
    )
    return (
        model.assign(features.with_curiosity_score(store.read("profiles", version)))
        .join(
            hint_sort_merge_join(baseline.select("card_code", "previous_cluster")),
            "card_code",
            "left",
        )
        .join(hint_sort_merge_join(added_line_counts), "card_code", "left")
        .withColumns(
            {"n_added_lines": zero_if_null("count"), "change_kind": change_kind}
        )
        .select(
            "card_code",
            *FEATURES,
            "n_added_lines",
            "change_kind",
            "previous_cluster",
            "cluster_id",
        )
    )
