"""Feature store jobs, reports for each feature group, and seasonality indices."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null, percent
from tillwise.operators import features, seasonality
from tillwise.operators.bounded import hint_sort_merge_join
from tillwise.operators.cleaning import clean_lines, held_back_lines, training_lines
from tillwise.operators.partitioning import ByCard
from tillwise.operators.quality import TableRules, enforce_rules
from tillwise.operators.rollup import profiles_through
from tillwise.operators.skew import Blocks
from tillwise.plans.ingest import read_clean_lines
from tillwise.schemas import ATTRIBUTES, FEATURES, REQUIRED_LINE_COLUMNS
from tillwise.session import run_concurrently
from tillwise.settings import (
    DEFAULT_CALENDAR,
    DEFAULT_VOCABULARY,
    SplitCalendar,
    RetailerVocabulary,
)
from tillwise.sources.storage import Location, resolve_output_folder, write_report
from tillwise.sources.tables import Source, read_table, staged, write_table

__all__ = [
    "build_feature_store",
    "build_corrected_feature_store",
    "rfm_features",
    "diversity_features",
    "channel_features",
    "market_features",
    "temporal_features",
    "latest_card_attributes",
    "seasonality_index",
    "replay_seasonality_index",
    "seasonally_adjusted_lines",
    "curiosity_index_equal_weights",
]

# Columns of the cleaned lines required to compute features.
FEATURE_INPUT_COLUMNS = (
    "row_no",
    *REQUIRED_LINE_COLUMNS,
    "net_spend",
    "brand",
    "axe",
    "market",
    "channel",
    *ATTRIBUTES,
)


def split_train_holdout(
    spark: SparkSession, source: Source, folder: str, calendar: SplitCalendar
) -> tuple[DataFrame, DataFrame]:
    """Validate and clean the raw lines, write the ``held_back_lines`` table, and return the training and holdout sets.

    Both are read back from typed Parquet, so downstream feature aggregations do not reparse the raw text.
    """
    lines = _read_validated_lines(spark, source)
    train, holdout = run_concurrently(
        spark,
        lambda: staged(
            training_lines(lines, calendar.split_date).select(*FEATURE_INPUT_COLUMNS),
            "training-lines",
        ),
        lambda: write_table(
            held_back_lines(lines, calendar.split_date), folder, "held_back_lines"
        ),
    )
    return train, holdout


def build_feature_store(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    calendar: SplitCalendar = DEFAULT_CALENDAR,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build card profiles for the full period and the training period from the raw lines.

    Writes ``full_profiles``, ``train_profiles`` and ``held_back_lines``, and returns both sets of profiles, labelled
    by ``feature_set``. Each set uses only lines from its own period, so no post-split data leaks into training.
    A single aggregation of the lines produces the mergeable totals for both sets.
    """
    folder = resolve_output_folder(spark, output_dir, "features")
    lines = _read_validated_lines(spark, source)
    end_dates = {"full": date.max, "train": calendar.split_date - timedelta(days=1)}
    profiles_by_set = ByCard.of_lines(lines).apply(
        lambda df: profiles_through(df, end_dates, calendar.as_of, vocabulary)
    )
    staged_profiles, _ = run_concurrently(
        spark,
        lambda: staged(profiles_by_set, "profiles"),
        lambda: write_table(
            held_back_lines(lines, calendar.split_date), folder, "held_back_lines"
        ),
    )

    def write_profiles(feature_set: str) -> DataFrame:
        profiles = features.with_curiosity_score(
            staged_profiles.filter(
                F.col(features.FEATURE_SET_COLUMN) == feature_set
            ).drop(features.FEATURE_SET_COLUMN)
        )
        stored_profiles = write_table(profiles, folder, f"{feature_set}_profiles")
        return stored_profiles.select(
            F.lit(feature_set).alias(features.FEATURE_SET_COLUMN), "*"
        )

    full_set, train_set = run_concurrently(
        spark, lambda: write_profiles("full"), lambda: write_profiles("train")
    )
    return full_set.unionByName(train_set)


def build_corrected_feature_store(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    calendar: SplitCalendar = DEFAULT_CALENDAR,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build and return training profiles with seasonally adjusted spend and basket features.

    The index is computed over all dates, while the profiles cover only the training period. Writes
    ``seasonality_index``, ``corrected_profiles`` and ``correction_report`` (card count and mean seasonality weight).
    """
    folder = resolve_output_folder(spark, output_dir, "corrected-features")
    lines = staged(
        read_clean_lines(spark, source).select(*FEATURE_INPUT_COLUMNS), "clean-lines"
    )
    index = write_table(
        seasonality.monthly_total_index(lines), folder, "seasonality_index"
    )
    train = training_lines(lines, calendar.split_date)
    adjusted_lines = seasonality.deseasonalise_lines(
        train, seasonality.collect_index_by_month(index)
    )
    metrics = Observation()
    profiles = (
        features.build_card_features(
            train, calendar.as_of, vocabulary, basket_lines=adjusted_lines
        )
        .join(
            hint_sort_merge_join(seasonality.card_weights(adjusted_lines)),
            "card_code",
            "left",
        )
        .select("card_code", *FEATURES, "seasonality_weight", *ATTRIBUTES)
        .observe(
            metrics,
            F.count("*").alias("n_cards"),
            F.avg("seasonality_weight").alias("mean_seasonality_weight"),
        )
    )
    profiles = write_table(profiles, folder, "corrected_profiles")
    write_report(spark, folder, "correction_report", metrics.get)
    return profiles


def rfm_features(
    spark: SparkSession, source: Source, calendar: SplitCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute recency, frequency, monetary value, basket sizes and discount ratio per card."""
    return features.rfm(read_clean_lines(spark, source), calendar.as_of)


def diversity_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each card's spend diversity across brands and product families, with a curiosity score from 0 to 100."""
    return features.diversity(read_clean_lines(spark, source))


def channel_features(
    spark: SparkSession,
    source: Source,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute the online ticket share and distinct channel count per card."""
    return features.channel_mix(read_clean_lines(spark, source), vocabulary)


def market_features(
    spark: SparkSession,
    source: Source,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute each card's share of spend on exclusive, selective and own-label ranges."""
    return features.market_mix(read_clean_lines(spark, source), vocabulary)


def temporal_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute tenure, purchase cadence and monthly spend trend per card."""
    return features.cadence_features(read_clean_lines(spark, source))


def latest_card_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest non-null gender, age, loyalty status and rule-based segment for each cardholder."""
    return features.latest_attributes(read_clean_lines(spark, source))


def seasonality_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a seasonality index from each calendar month's total sales relative to the monthly average."""
    return seasonality.monthly_total_index(read_clean_lines(spark, source))


def replay_seasonality_index(
    spark: SparkSession, source: Source, calendar: SplitCalendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute a seasonality index from mean line sales per holdout month; the replay divides sales by this index."""
    return seasonality.mean_line_index(
        read_clean_lines(spark, source, calendar.split_date)
    )


def seasonally_adjusted_lines(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Return each line's seasonally adjusted amounts along with its card's mean seasonality index.

    Writes ``seasonality_index`` and ``adjustment_report`` (total sales before and after, and the percentage change).
    """
    folder = resolve_output_folder(spark, output_dir, "adjusted-lines")
    columns = (
        "row_no",
        "card_code",
        "transaction_date",
        "sales_eur",
        "discount_eur",
        "net_spend",
    )
    lines = staged(read_clean_lines(spark, source).select(*columns), "clean-lines")
    index = write_table(
        seasonality.monthly_total_index(lines), folder, "seasonality_index"
    )
    adjusted_lines = seasonality.deseasonalise_lines(
        lines, seasonality.collect_index_by_month(index)
    )

    sales_before = zero_if_null(F.sum("total_sales"))
    sales_after = zero_if_null(F.sum(F.col("total_sales") / F.col("season_index")))
    totals = index.agg(
        sales_before.alias("sales_before"),
        sales_after.alias("sales_after"),
        percent(sales_after - sales_before, sales_before).alias("change_pct"),
    )
    write_report(spark, folder, "adjustment_report", totals.first().asDict())

    blocks = Blocks.measure(lines, "card_code", "row_no")
    return blocks.look_up(
        adjusted_lines, seasonality.card_weights(adjusted_lines)
    ).select(
        "row_no",
        "card_code",
        "transaction_date",
        "season_index",
        F.col("sales_eur").alias("sales_adj"),
        F.col("discount_eur").alias("discount_adj"),
        F.col("net_spend").alias("net_spend_adj"),
        "seasonality_weight",
    )


def curiosity_index_equal_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute each profile's curiosity score with equal weights and fall back to it when the stored score is null."""
    equal_weights = dict.fromkeys(
        features.CURIOSITY_WEIGHTS, 100 / len(features.CURIOSITY_WEIGHTS)
    )
    profiles = read_table(spark, source, "card_profiles").select(
        "card_code", "icb_score", *equal_weights
    )
    return features.with_curiosity_score(profiles, equal_weights, "icb_equal").select(
        "card_code",
        "icb_equal",
        F.col("icb_score").alias("icb_stored"),
        F.coalesce("icb_score", "icb_equal").alias("icb_used"),
    )


def _read_validated_lines(spark: SparkSession, source: Source) -> DataFrame:
    raw_lines = read_table(spark, source, "ticket_lines")
    enforce_rules(raw_lines, TableRules(required=REQUIRED_LINE_COLUMNS), "ticket_lines")
    return clean_lines(raw_lines)
