"""End-to-end pipeline from a raw export to personas, migrations and business value, resumable by stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.columns import zero_if_null
from tillwise.functions.money import lifetime_value
from tillwise.operators.features import build_card_features
from tillwise.operators.migrations import MOVE
from tillwise.operators.purchases import TICKET_KEY
from tillwise.operators.replay import card_outcomes
from tillwise.plans.features import split_train_holdout
from tillwise.plans.modelling import MODEL_FOLDER, train_segment_model
from tillwise.plans.personas import build_persona_cards
from tillwise.plans.replay import HeldBack, publish_events, replay_steps
from tillwise.plans.value import business_kpi_table
from tillwise.session import run_concurrently
from tillwise.settings import (
    DEFAULT_CALENDAR,
    DEFAULT_ECONOMICS,
    DEFAULT_TRAINING_CONFIG,
    DEFAULT_VOCABULARY,
    SplitCalendar,
    EconomicAssumptions,
    TrainingConfig,
    RetailerVocabulary,
)
from tillwise.sources.models import load_model, get_model_paths
from tillwise.sources.persona_cards import get_persona_cards_path
from tillwise.sources.stages import Stage, run_stages, compute_table_fingerprints
from tillwise.sources.storage import Location, join_path, resolve_output_folder
from tillwise.sources.tables import (
    Inputs,
    Source,
    read_table,
    staged,
    get_table_path,
    write_table,
)

__all__ = ["segmentation_end_to_end"]


def segmentation_end_to_end(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    calendar: SplitCalendar = DEFAULT_CALENDAR,
    vocabulary: RetailerVocabulary = DEFAULT_VOCABULARY,
    training: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    economics: EconomicAssumptions = DEFAULT_ECONOMICS,
) -> DataFrame:
    """Build profiles, a model, personas, migrations and business KPIs using only the raw lines.

    The model is fitted on the training period only. Rerunning with the same output folder skips completed stages and
    runs the rest. Returns the value metrics and the initial and final segment of every training or replayed card.
    """
    folder = resolve_output_folder(spark, output_dir, "segmentation")
    model_paths = get_model_paths(join_path(folder, MODEL_FOLDER))
    # Downstream stages read only this run's outputs. The source's persona names belong to another model's clusters.
    results = Inputs(
        folder,
        model_paths | {"card_profiles": get_table_path(folder, "train_profiles")},
    )

    def get_output_paths(*names: str) -> list[str]:
        return [get_table_path(folder, name) for name in names]

    stages = [
        Stage(
            "features",
            lambda: _build_train_profiles(spark, source, folder, calendar, vocabulary),
            get_output_paths("train_profiles", "held_back_lines"),
        ),
        Stage(
            "model",
            lambda: train_segment_model(spark, results, folder, training),
            [
                *model_paths.values(),
                *get_output_paths("cluster_count_scores", "labelled_profiles"),
            ],
        ),
        Stage(
            "personas",
            lambda: build_persona_cards(spark, results, folder, economics),
            [
                get_persona_cards_path(folder),
                *get_output_paths("segment_profiles", "segment_deltas"),
            ],
        ),
        Stage(
            "migrations",
            lambda: _run_replay(spark, results, folder, calendar),
            get_output_paths("migration_events", "replay_matrix", "replay_outcomes"),
        ),
        Stage(
            "business",
            lambda: business_kpi_table(spark, results, folder, economics),
            get_output_paths("business_kpis"),
        ),
    ]
    run_fingerprint = repr(
        (
            compute_table_fingerprints(spark, source, "ticket_lines"),
            calendar,
            vocabulary,
            training,
            economics,
        )
    )
    run_stages(spark, stages, join_path(folder, "stages"), run_fingerprint)
    return _build_card_summary(spark, folder, economics)


def _build_train_profiles(
    spark: SparkSession,
    source: Source,
    folder: str,
    calendar: SplitCalendar,
    vocabulary: RetailerVocabulary,
) -> None:
    train_lines, _ = split_train_holdout(spark, source, folder, calendar)
    write_table(
        build_card_features(train_lines, calendar.as_of, vocabulary),
        folder,
        "train_profiles",
    )


def _run_replay(
    spark: SparkSession, results: Inputs, folder: str, calendar: SplitCalendar
) -> None:
    model = load_model(spark, results)
    holdout = HeldBack.of(read_table(spark, folder, "held_back_lines"), calendar)
    steps = replay_steps(spark, results, holdout.purchases, model)
    steps = staged(
        steps.select(
            *TICKET_KEY, "ticket_no", "ticket_date", "step_no", "monetary", *MOVE
        ),
        "replay-steps",
    )
    run_concurrently(
        spark,
        lambda: publish_events(steps, model, folder, calendar),
        lambda: write_table(card_outcomes(steps), folder, "replay_outcomes"),
    )


def _build_card_summary(
    spark: SparkSession, folder: str, economics: EconomicAssumptions
) -> DataFrame:
    train_cards = read_table(spark, folder, "labelled_profiles").select(
        "card_code",
        F.col("monetary").alias("train_monetary"),
        lifetime_value(economics).alias("clv"),
        F.col("cluster_id").alias("initial_cluster"),
    )
    return train_cards.join(
        read_table(spark, folder, "replay_outcomes"), "card_code", "full"
    ).select(
        "card_code",
        "train_monetary",
        "clv",
        zero_if_null("n_replayed").alias("n_replayed"),
        F.coalesce("final_monetary", "train_monetary").alias("final_monetary"),
        "initial_cluster",
        F.coalesce("final_cluster", "initial_cluster").alias("final_cluster"),
        zero_if_null("n_migrations").alias("n_migrations"),
    )
