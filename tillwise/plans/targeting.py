"""Campaign targeting jobs, based on an exact bitmap index of buyers by product family, market and channel."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import audiences
from tillwise.operators.totals import MONTH_COLUMN
from tillwise.plans.ingest import read_clean_lines
from tillwise.sources.audience_index import AudienceIndex
from tillwise.sources.storage import Location, resolve_output_folder, new_staging_dir
from tillwise.sources.tables import Source, get_source_folder

__all__ = ["build_audience_index", "audience_overlaps", "select_audience"]


def build_audience_index(
    spark: SparkSession, source: Source, output_dir: Location | None = None
) -> DataFrame:
    """Add ``ticket_lines`` to the audience index in the output folder, and count each audience's cards by month.

    Batches may arrive out of order, repeat or overlap. Updates are incremental: earlier lines are not reread.
    """
    index = AudienceIndex(spark, resolve_output_folder(spark, output_dir, "audiences"))
    index.add(read_clean_lines(spark, source))
    bitmaps = (
        index.sets()
        .groupBy(MONTH_COLUMN, "audience", "block")
        .agg(F.bitmap_or_agg("cards").alias("cards"))
    )
    return bitmaps.groupBy(MONTH_COLUMN, "audience").agg(
        F.sum(F.bitmap_count("cards")).alias("n_cards")
    )


def audience_overlaps(
    spark: SparkSession,
    source: Source,
    dimensions: tuple[str, ...] = audiences.DIMENSIONS,
    first_month: date = date.min,
    last_month: date = date.max,
) -> DataFrame:
    """Compute the exact buyer overlap and lift for every pair of product families, markets or channels.

    A high ``lift`` indicates which family or channel to cross-sell. Month arguments accept any day of the month. If the
    data folder has no audience index, one is first built from its ``ticket_lines``.
    """
    return audiences.compute_audience_overlaps(
        _load_audience_index(spark, source).sets(first_month, last_month), dimensions
    )


def select_audience(
    spark: SparkSession,
    source: Source,
    all_of: tuple[str, ...] = ("axe=SKINCARE",),
    any_of: tuple[str, ...] = (),
    none_of: tuple[str, ...] = ("axe=FRAGRANCE",),
    first_month: date = date.min,
    last_month: date = date.max,
) -> DataFrame:
    """Select a campaign's target cards: by default, skincare buyers who bought no fragrance.

    All conditions apply to the same month range. If the data folder has no audience index, one is first built from
    its ``ticket_lines``.
    """
    index = _load_audience_index(spark, source)
    return index.codes_of(
        audiences.select_audience_cards(
            index.sets(first_month, last_month), all_of, any_of, none_of
        )
    )


def _load_audience_index(spark: SparkSession, source: Source) -> AudienceIndex:
    index = AudienceIndex(spark, get_source_folder(source))
    if not index.exists():
        index = AudienceIndex(spark, new_staging_dir(spark, "audiences"))
        index.add(read_clean_lines(spark, source))
    return index
