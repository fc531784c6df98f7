"""Comparisons between groups of cards based on their profiles. Null features are treated as 0 unless noted."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    mean_where,
    zero_if_null,
    percent,
    named_struct,
    steady_mean,
)
from tillwise.operators.features import fill_null_features
from tillwise.operators.quantiles import summarise_columns
from tillwise.operators.ranking import with_global_rank
from tillwise.sources.tables import staged

MEN, WOMEN = 1, 2
VALUE_KPIS = ("monetary", "avg_basket", "frequency", "discount_ratio", "icb_score")
LEGACY_KPIS = (
    "monetary",
    "avg_basket",
    "frequency",
    "recency_days",
    "discount_ratio",
    "pct_estore",
    "icb_score",
)
HIGH_CURIOSITY_THRESHOLD = 70
MAX_AXES_SHOWN = 8
CURIOSITY_BIN_EDGES = (0, 30, 60, 70, 100)
SPEND_CAP_PERCENTILE = 99
TREND_LINE_SIZE_THRESHOLD = 10


def compare_groups(profiles: DataFrame) -> DataFrame:
    """Split cards into ``a`` and ``b`` by channel, axes and gender; return sizes, KPI means and percent differences."""
    groups = {
        "channel": (F.col("is_omnichannel") == 1, F.col("is_omnichannel") == 0),
        "axes": (F.col("unique_axes") > 1, F.col("unique_axes") == 1),
        "gender": (F.col("gender") == MEN, F.col("gender") == WOMEN),
    }
    comparisons = (
        named_struct(
            comparison=comparison,
            n_a=F.count_if(in_a),
            n_b=F.count_if(in_b),
            mean_a=F.array(*(mean_where(in_a, kpi) for kpi in VALUE_KPIS)),
            mean_b=F.array(*(mean_where(in_b, kpi) for kpi in VALUE_KPIS)),
        )
        for comparison, (in_a, in_b) in groups.items()
    )
    group_stats = (
        fill_null_features(profiles)
        .agg(F.count("*").alias("n_cards"), F.array(*comparisons).alias("comparisons"))
        .select(
            "n_cards", F.inline("comparisons"), F.lit(list(VALUE_KPIS)).alias("kpi")
        )
        .select(
            "n_cards",
            "comparison",
            "n_a",
            "n_b",
            F.inline(F.arrays_zip("kpi", "mean_a", "mean_b")),
        )
    )
    return group_stats.select(
        "comparison",
        "kpi",
        "n_a",
        "n_b",
        (F.col("n_cards") - F.col("n_a") - F.col("n_b")).alias("n_neither"),
        percent("n_a", "n_cards").alias("pct_a"),
        percent("n_b", "n_cards").alias("pct_b"),
        "mean_a",
        "mean_b",
        percent(F.col("mean_a") - F.col("mean_b"), "mean_b").alias("delta_pct"),
    )


def generation_profile(profiles: DataFrame) -> DataFrame:
    """Return the card count and KPI means for each cardholder generation, ranked by mean spend."""
    generations = (
        fill_null_features(profiles)
        .filter(F.col("age_generation").isNotNull())
        .groupBy("age_generation")
        .agg(
            F.count("*").alias("n_cards"),
            *(steady_mean(kpi).alias(kpi) for kpi in VALUE_KPIS),
        )
    )
    ranked = with_global_rank(
        staged(generations, "generations"), F.desc("monetary"), "age_generation"
    )
    return ranked.select("age_generation", "rank_no", "n_cards", *VALUE_KPIS)


def legacy_segment_profile(profiles: DataFrame) -> DataFrame:
    """Return the segment mean, global mean and min-max scaled mean for each rule-based segment and KPI."""
    means = (
        fill_null_features(profiles)
        .groupBy("rfm_segment_id")
        .agg(
            F.count("*").alias("n_cards"),
            *(steady_mean(kpi).alias(kpi) for kpi in LEGACY_KPIS),
        )
        .unpivot(["rfm_segment_id", "n_cards"], list(LEGACY_KPIS), "kpi", "mean_value")
    )
    kpi_window = Window.partitionBy("kpi")
    has_segment = F.col("rfm_segment_id").isNotNull()
    mean = F.col("mean_value")
    total_cards = F.sum("n_cards").over(kpi_window)
    min_mean, max_mean = (
        agg_fn(F.when(has_segment, mean)).over(kpi_window) for agg_fn in (F.min, F.max)
    )
    return means.select(
        "rfm_segment_id",
        "kpi",
        "n_cards",
        percent("n_cards", total_cards).alias("pct_cards"),
        "mean_value",
        (F.sum(mean * F.col("n_cards")).over(kpi_window) / total_cards).alias(
            "global_mean"
        ),
        F.try_divide(mean - min_mean, max_mean - min_mean).alias("scaled_value"),
    ).filter(has_segment)


def trait_shares(profiles: DataFrame) -> DataFrame:
    """Return the count and percentage of cards per behavioural trait and per number of product families bought."""
    behaviour_flags = {
        "single_brand": F.col("top_brand_share") == 1,
        "high_curiosity": F.col("icb_score") >= HIGH_CURIOSITY_THRESHOLD,
        "all_online": F.col("pct_estore") == 1,
        "omnichannel": F.col("is_omnichannel") == 1,
        "rising": F.col("trend_spend_monthly") > 0,
        "falling": F.col("trend_spend_monthly") < 0,
    }
    n_axes = F.least("unique_axes", F.lit(MAX_AXES_SHOWN))
    traits = behaviour_flags | {
        f"axes_{count}": n_axes == count for count in range(MAX_AXES_SHOWN + 1)
    }
    counts = F.map_from_arrays(
        F.lit(list(traits)), F.array(*map(F.count_if, traits.values()))
    )
    return (
        fill_null_features(profiles)
        .agg(F.count("*").alias("all_cards"), counts.alias("counts"))
        .select("all_cards", F.explode("counts").alias("trait", "n_cards"))
        .filter(F.col("trait").isin(list(behaviour_flags)) | (F.col("n_cards") > 0))
        .select("trait", "n_cards", percent("n_cards", "all_cards").alias("pct_cards"))
    )


def curiosity_bands(profiles: DataFrame) -> DataFrame:
    """Return the card count and mean spend per curiosity score bin. Bins are ``(lower, upper]``, so 0 is excluded."""
    score = F.col("icb_score")
    bands = [
        F.when(score <= upper, f"{lower}-{upper}")
        for lower, upper in pairwise(CURIOSITY_BIN_EDGES)
    ]
    return (
        profiles.filter(
            (score > CURIOSITY_BIN_EDGES[0]) & (score <= CURIOSITY_BIN_EDGES[-1])
        )
        .groupBy(F.coalesce(*bands).alias("band"))
        .agg(
            F.count("*").alias("n_cards"),
            F.avg(zero_if_null("monetary")).alias("mean_spend"),
        )
    )


def curiosity_spend_fit(profiles: DataFrame) -> DataFrame:
    """Return one row with the linear fit of capped spend on curiosity and the uncapped correlation, excluding nulls."""
    score = F.col("icb_score")
    spend = F.col("monetary")
    cards = profiles.filter(score.isNotNull() & spend.isNotNull())
    summary = summarise_columns(cards, ["monetary"], [SPEND_CAP_PERCENTILE])["monetary"]
    cap = F.lit(summary.percentile(SPEND_CAP_PERCENTILE)).cast("double")
    capped_spend = F.least(F.greatest(spend, F.lit(0.0)), cap)
    score_varies, spend_varies = (
        F.min(column) < F.max(column) for column in (score, spend)
    )
    can_fit = score_varies & (F.count("*") > TREND_LINE_SIZE_THRESHOLD)
    correlation = F.try_divide(
        F.covar_pop(score, spend), F.stddev_pop(score) * F.stddev_pop(spend)
    )
    return cards.agg(
        F.count("*").alias("n_cards"),
        cap.alias("spend_cap"),
        F.when(can_fit, F.regr_slope(capped_spend, score)).alias("slope"),
        F.when(can_fit, F.regr_intercept(capped_spend, score)).alias("intercept"),
        F.when(score_varies & spend_varies, correlation).alias("r"),
    )
