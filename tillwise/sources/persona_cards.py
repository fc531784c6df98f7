"""Read and write persona cards as nested UTF-8 JSON Lines, for tools that do not support Parquet."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.storage import Location
from tillwise.sources.tables import get_table_path

PERSONA_CARD_SCHEMA = """
    cluster_id bigint, persona_name string, n_cards bigint, pct_cards double, total_spend double,
    kpis struct<
        monetary: double, avg_basket: double, frequency: double, recency_days: double,
        discount_ratio: double, pct_estore: double, icb_score: double, clv_estimated: double
    >,
    deltas struct<
        monetary: string, avg_basket: string, frequency: string, recency_days: string, discount_ratio: string
    >,
    recommendations array<string>
"""


def get_persona_cards_path(folder: Location) -> str:
    """Return the path of the persona card export in ``folder``."""
    return get_table_path(folder, "persona_cards", "json")


def write_persona_cards(cards: DataFrame, folder: Location) -> None:
    """Export persona cards, one per segment, overwriting any existing export."""
    cards.write.json(
        get_persona_cards_path(folder),
        mode="overwrite",
        encoding="UTF-8",
        ignoreNullFields=False,
    )


def read_persona_cards(spark: SparkSession, folder: Location) -> DataFrame:
    """Read exported persona cards with the declared schema, failing on any malformed record."""
    return spark.read.json(
        get_persona_cards_path(folder), schema=PERSONA_CARD_SCHEMA, mode="FAILFAST"
    )
