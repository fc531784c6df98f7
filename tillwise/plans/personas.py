"""The persona job, its supporting reports, and the per-card lookup table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import personas
from tillwise.operators.features import build_card_features, fill_null_features
from tillwise.plans.ingest import read_clean_lines
from tillwise.plans.modelling import read_segmented_cards
from tillwise.session import run_concurrently
from tillwise.settings import (
    DEFAULT_ECONOMICS,
    DEFAULT_VOCABULARY,
    EconomicAssumptions,
    RetailerVocabulary,
)
from tillwise.sources.models import load_model
from tillwise.sources.persona_cards import read_persona_cards, write_persona_cards
from tillwise.sources.storage import Location, resolve_output_folder
from tillwise.sources.tables import Source, read_lookup, read_table, staged, write_table

__all__ = [
    "build_persona_cards",
    "segment_profiles",
    "segment_top_axe_brand",
    "segment_deltas",
    "segment_baseline_deltas",
    "segment_recommendations",
    "persona_advice_sheets",
    "segment_radar",
    "segment_legacy_crosstab",
    "card_view",
    "look_up_card",
]


def build_persona_cards(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Build a nested persona summary of each segment for marketing.

    Writes the ``segment_profiles`` and ``segment_deltas`` tables, and ``persona_cards`` as JSON, which it reads back.
    """
    folder = resolve_output_folder(spark, output_dir, "personas")
    segments = write_table(segment_profiles(spark, source), folder, "segment_profiles")
    persona_names = read_lookup(spark, source, "persona_names")
    run_concurrently(
        spark,
        lambda: write_table(
            personas.segment_deltas(segments), folder, "segment_deltas"
        ),
        lambda: write_persona_cards(
            personas.persona_cards(segments, persona_names, economics), folder
        ),
    )
    return read_persona_cards(spark, folder)


def segment_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each segment's size, share of spend and the means of sixteen features."""
    return personas.segment_profiles(read_segmented_cards(spark, source))


def segment_top_axe_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Return each segment's top product family and brand by spend."""
    return personas.segment_favourites(
        read_segmented_cards(spark, source), read_clean_lines(spark, source)
    )


def segment_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each segment's KPIs with the mean across cards and the mean across segments."""
    return personas.segment_deltas(segment_profiles(spark, source))


def segment_baseline_deltas(
    spark: SparkSession,
    source: Source,
    baseline: Mapping[str, float] | None = None,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 9, 30),
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Segment the cards active in a period using that period's lines, and compare each segment with a baseline.

    ``baseline`` maps each KPI to a value. It defaults to the means of the stored ``card_profiles``.
    """
    if baseline is None:
        stored_profiles = fill_null_features(read_table(spark, source, "card_profiles"))
        baseline = (
            stored_profiles.agg(
                *(F.avg(kpi).alias(kpi) for kpi in personas.PROFILE_KPIS)
            )
            .first()
            .asDict()
        )
    lines = read_clean_lines(spark, source, first_day, last_day)
    cards = load_model(spark, source).assign(
        build_card_features(lines, last_day, vocabulary)
    )
    return personas.baseline_deltas(personas.segment_profiles(cards), baseline)


def segment_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend a channel, an offer type and a lifecycle action for each segment."""
    return segment_profiles(spark, source).select(
        "cluster_id",
        *(
            column.alias(name)
            for name, column in personas.recommendation_columns().items()
        )
    )


def persona_advice_sheets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each persona's recommendations as text, followed by its campaign ideas.

    The optional ``advice_texts`` table overrides the text of any advice code.
    """
    lookups = (
        read_lookup(spark, source, name)
        for name in ("persona_names", "playbook_entries", "advice_texts")
    )
    return personas.build_recommendation_sheets(
        staged(segment_profiles(spark, source), "segments"), *lookups
    )


def segment_radar(spark: SparkSession, source: Source) -> DataFrame:
    """Compute eight radar chart scores, each from 0 to 1, for every persona."""
    return personas.compute_radar_scores(
        read_segmented_cards(spark, source), read_clean_lines(spark, source)
    )


def segment_legacy_crosstab(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate cards by model segment and legacy rule-based segment."""
    model = load_model(spark, source)
    return personas.legacy_crosstab(
        model.assign(read_table(spark, source, "card_profiles")), model.cluster_ids
    )


def card_view(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Write the ``card_view`` table with each card's persona, KPIs, churn flag and campaign ideas.

    The table is sorted by card code so that Parquet statistics prune a ``look_up_card`` scan to a single row group.
    """
    lookups = (
        read_lookup(spark, source, name)
        for name in ("persona_names", "crm_actions", "playbook_entries")
    )
    records = personas.build_card_records(
        read_segmented_cards(spark, source), *lookups, economics
    )
    return write_table(
        records.orderBy("card_code"),
        resolve_output_folder(spark, output_dir, "card-view"),
        "card_view",
    )


def look_up_card(spark: SparkSession, source: Source, card_code: str) -> DataFrame:
    """Fetch one card from a published ``card_view``, trimming spaces from the code. Unknown codes return no rows."""
    return read_table(spark, source, "card_view").filter(
        F.col("card_code") == card_code.strip(" ")
    )
