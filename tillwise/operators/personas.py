"""Segments described as personas. ``cards`` are profiles with a ``cluster_id`` and null features filled with 0.

Cards are reduced to one row per segment by partial aggregation; everything else works on those few rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    lookup,
    zero_if_null,
    percent,
    named_struct,
    sum_where,
    round_to_cents,
)
from tillwise.functions.labels import percent_gap_label, point_gap_label
from tillwise.functions.money import is_dormant, lifetime_value
from tillwise.operators.bounded import (
    broadcast_if_small,
    is_small,
    hint_sort_merge_join,
)
from tillwise.operators.cleaning import filter_lines_with_card
from tillwise.operators.ranking import aggregate_over_report, report_row_number
from tillwise.schemas import DOWNGRADE, PLAYBOOK_TEXT_COLUMNS
from tillwise.settings import EconomicAssumptions

PROFILE_KPIS = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_basket",
    "discount_ratio",
    "pct_estore",
    "brand_entropy",
    "icb_score",
    "tenure_days",
    "is_omnichannel",
    "pct_exclusive",
    "pct_selective",
    "pct_house",
    "axe_entropy",
    "top_brand_share",
    "purchase_regularity",
)
# The KPIs in a persona summary and the decimal places each is rounded to.
CARD_DECIMALS = {
    "monetary": 2,
    "avg_basket": 2,
    "frequency": 2,
    "recency_days": 1,
    "discount_ratio": 4,
    "pct_estore": 4,
    "icb_score": 1,
    "clv_estimated": 2,
}
HEADLINE_KPIS = (
    "monetary",
    "avg_basket",
    "frequency",
    "recency_days",
    "discount_ratio",
)
# The product families on the radar chart, each with the default share for a segment without sales.
RADAR_FAMILIES = {"skincare": ("SKINCARE", 0.3), "fragrance": ("FRAGRANCE", 0.1)}
RADAR_PROMO_FACTOR = 5
# The default text for each advice code; marketing can override it.
ADVICE_TEXTS = {
    "digital": "Reach these clients by e-mail and in the app, where most of their orders start.",
    "in_store": "Address these clients at the counter and by post, since they rarely order online.",
    "omnichannel": "Make every offer valid both online and in the shops, and point out collection in store.",
    "flash_offers": "Send short, dated discounts and keep full-price campaigns for other segments.",
    "premium": "Offer previews and services around the exclusive ranges instead of discounts.",
    "loyalty_points": "Reward the next purchase with extra points instead of a lower price.",
    "reactivation": "Invite them back with a personal message and one reason to visit this month.",
    "discovery": "Put samples of brands that they have not tried into their next order.",
    "onboarding": "Explain what the card brings and give them a reason for a second purchase.",
    "replenishment": "Remind them of their usual products shortly before these run out.",
}


def with_persona_names(
    df: DataFrame, names: DataFrame, key: str = "cluster_id", prefix: str = "Cluster"
) -> DataFrame:
    """Add the ``persona_name`` of the cluster in column ``key``, defaulting to ``<prefix> <id>``."""
    names = broadcast_if_small(
        names.select(F.col("cluster_id").alias(key), "persona_name")
    )
    fallback = F.concat(F.lit(f"{prefix} "), F.col(key).cast("string"))
    return (
        df.drop("persona_name")
        .join(names, key, "left")
        .withColumn("persona_name", F.coalesce("persona_name", fallback))
    )


def segment_profiles(cards: DataFrame) -> DataFrame:
    """Return each segment's size, spend, share of cards and spend, spend rank and mean of every profile KPI."""
    segments = cards.groupBy("cluster_id").agg(
        F.count("*").alias("n_cards"),
        F.sum("monetary").alias("total_spend"),
        *(F.avg(kpi).alias(kpi) for kpi in PROFILE_KPIS),
    )
    return segments.select(
        "cluster_id",
        "n_cards",
        percent("n_cards", aggregate_over_report(F.sum("n_cards"))).alias("pct_cards"),
        "total_spend",
        percent("total_spend", aggregate_over_report(F.sum("total_spend"))).alias(
            "pct_spend"
        ),
        report_row_number(F.desc("total_spend"), "cluster_id").alias("spend_rank"),
        *PROFILE_KPIS,
    )


def segment_deltas(segments: DataFrame) -> DataFrame:
    """Return the percentage difference from the mean over cards and the mean over segments, per segment and KPI."""
    kpi_window = Window.partitionBy("kpi")
    mean = F.col("mean_value")
    means = segments.unpivot(
        ["cluster_id", "n_cards"], list(PROFILE_KPIS), "kpi", "mean_value"
    ).select(
        "cluster_id",
        "kpi",
        "mean_value",
        (
            F.sum(mean * F.col("n_cards")).over(kpi_window)
            / F.sum("n_cards").over(kpi_window)
        ).alias("card_mean"),
        F.avg(mean).over(kpi_window).alias("cluster_mean"),
    )
    baselines = {
        "delta_vs_cards_pct": F.col("card_mean"),
        "delta_vs_clusters_pct": F.col("cluster_mean"),
    }
    return means.withColumns(
        {
            name: zero_if_null(percent(mean - base, F.abs(base)))
            for name, base in baselines.items()
        }
    )


def baseline_deltas(
    segments: DataFrame, baseline: Mapping[str, float | None]
) -> DataFrame:
    """Return the percentage difference from a baseline per segment and KPI; 0 where the baseline is 0 or missing."""
    baseline_value = lookup(baseline, "kpi").cast("double")
    return segments.unpivot(
        ["cluster_id", "n_cards"], list(PROFILE_KPIS), "kpi", "mean_value"
    ).select(
        "cluster_id",
        "kpi",
        "n_cards",
        "mean_value",
        baseline_value.alias("baseline_value"),
        zero_if_null(
            percent(F.col("mean_value") - baseline_value, F.abs(baseline_value))
        ).alias("delta_pct"),
    )


def recommendation_columns() -> dict[str, Column]:
    """Derive the channel, offer and lifecycle advice from a segment's means. The first matching rule applies."""
    online_share = F.col("pct_estore")
    premium_share = F.col("pct_exclusive") + F.col("pct_selective")
    return {
        "channel_advice": (
            F.when(online_share > 0.5, "digital")
            .when(online_share < 0.1, "in_store")
            .otherwise("omnichannel")
        ),
        "offer_advice": (
            F.when(F.col("discount_ratio") > 0.20, "flash_offers")
            .when(premium_share > 0.70, "premium")
            .otherwise("loyalty_points")
        ),
        "lifecycle_advice": (
            F.when(F.col("recency_days") > 90, "reactivation")
            .when(F.col("icb_score") > 60, "discovery")
            .when(F.col("frequency") < 2, "onboarding")
            .otherwise("replenishment")
        ),
    }


def build_recommendation_sheets(
    segments: DataFrame, names: DataFrame, playbook: DataFrame, overrides: DataFrame
) -> DataFrame:
    """List each segment's three recommendation texts followed by its playbook campaigns, numbered from 1.

    ``overrides`` may supply an ``advice_text`` for an ``advice_code``; if it is missing or blank, the default applies.
    """
    advice_structs = [
        named_struct(
            advice_no=number, kind=name.removesuffix("_advice"), advice_code=code
        )
        for number, (name, code) in enumerate(recommendation_columns().items(), start=1)
    ]
    valid_overrides = overrides.filter(
        F.col("advice_code").isin(list(ADVICE_TEXTS)) & (F.trim("advice_text") != "")
    )
    recommendations = (
        segments.select("cluster_id", F.inline(F.array(*advice_structs)))
        .join(
            F.broadcast(
                valid_overrides.groupBy("advice_code").agg(
                    F.min("advice_text").alias("own")
                )
            ),
            "advice_code",
            "left",
        )
        .withColumn(
            "advice_text", F.coalesce("own", lookup(ADVICE_TEXTS, "advice_code"))
        )
    )
    advice_no = len(advice_structs) + F.row_number().over(
        Window.partitionBy("cluster_id").orderBy("entry_no")
    )
    campaigns = (
        playbook.select("cluster_id", "entry_no", *PLAYBOOK_TEXT_COLUMNS)
        .join(segments, "cluster_id", "left_semi")
        .withColumns({"advice_no": advice_no, "kind": F.lit("playbook")})
    )
    return with_persona_names(
        recommendations.unionByName(campaigns, allowMissingColumns=True), names
    ).select(
        "cluster_id",
        "advice_no",
        "persona_name",
        "kind",
        "advice_code",
        "advice_text",
        "entry_no",
        *PLAYBOOK_TEXT_COLUMNS,
    )


def persona_cards(
    segments: DataFrame, names: DataFrame, economics: EconomicAssumptions
) -> DataFrame:
    """Build one nested row per segment: size, KPIs, formatted deltas from the average segment, and recommendations."""

    def format_delta(kpi: str) -> Column:
        formatter = point_gap_label if kpi == "discount_ratio" else percent_gap_label
        return formatter(F.col(kpi), F.col(f"average_{kpi}")).alias(kpi)

    averages = {
        f"average_{kpi}": aggregate_over_report(F.avg(kpi)) for kpi in HEADLINE_KPIS
    }
    segment_kpis = segments.withColumns(
        averages | {"clv_estimated": lifetime_value(economics)}
    )
    return with_persona_names(segment_kpis, names, prefix="Persona").select(
        "cluster_id",
        "persona_name",
        "n_cards",
        "pct_cards",
        "total_spend",
        F.struct(
            *(
                F.round(kpi, decimals).alias(kpi)
                for kpi, decimals in CARD_DECIMALS.items()
            )
        ).alias("kpis"),
        F.struct(*map(format_delta, HEADLINE_KPIS)).alias("deltas"),
        F.array(*recommendation_columns().values()).alias("recommendations"),
    )


def segment_favourites(cards: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each segment's top product family and brand by spend, or null if its cards bought none.

    Lines are pre-aggregated by card and item before the join, so a hot card contributes one row per item.
    """
    facets = ["axe", "brand"]
    spend = (
        filter_lines_with_card(lines)
        .groupBy("card_code", *facets)
        .agg(F.sum("sales_eur").alias("sales"))
    )
    totals = (
        cards.select("card_code", "cluster_id")
        .join(hint_sort_merge_join(spend), "card_code", "left")
        .unpivot(["cluster_id", "sales"], facets, "facet", "item")
        .groupBy("cluster_id", "facet", "item")
        .agg(F.sum("sales").alias("sales"))
    )
    sort_key = F.struct((-round_to_cents("sales")).alias("lead"), "item", "sales")
    agg_exprs = []
    for facet in facets:
        top_item = F.min(
            F.when((F.col("facet") == facet) & F.col("item").isNotNull(), sort_key)
        )
        agg_exprs += [
            top_item["item"].alias(f"top_{facet}"),
            top_item["sales"].alias(f"top_{facet}_sales"),
        ]
    return totals.groupBy("cluster_id").agg(*agg_exprs)


def compute_radar_scores(cards: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute eight scores per segment, capped at 1: six from its mean profile and two product family sales shares."""
    family_sales = (
        sum_where(F.col("axe") == axe, "sales_eur").alias(score)
        for score, (axe, _) in RADAR_FAMILIES.items()
    )
    spend = (
        filter_lines_with_card(lines)
        .groupBy("card_code")
        .agg(F.sum("sales_eur").alias("sales"), *family_sales)
    )
    segments = (
        cards.join(hint_sort_merge_join(spend), "card_code", "left")
        .groupBy("cluster_id")
        .agg(
            *(F.avg(kpi).alias(kpi) for kpi in PROFILE_KPIS),
            *(
                F.try_divide(F.sum(score), F.sum("sales")).alias(score)
                for score in RADAR_FAMILIES
            ),
        )
    )

    def normalise_by_max(kpi: str) -> Column:
        return F.col(kpi) / F.greatest(aggregate_over_report(F.max(kpi)), F.lit(1.0))

    scores = {
        "budget": normalise_by_max("monetary"),
        "loyalty": normalise_by_max("frequency"),
        "diversity": normalise_by_max("brand_entropy"),
        "premium": (F.col("pct_selective") + F.col("pct_exclusive")) / 2,
        "digital": F.col("pct_estore"),
        "promo": RADAR_PROMO_FACTOR * F.col("discount_ratio"),
        **{
            score: F.coalesce(score, F.lit(default_share))
            for score, (_, default_share) in RADAR_FAMILIES.items()
        },
    }
    return segments.select(
        "cluster_id",
        *(F.least(score, F.lit(1.0)).alias(name) for name, score in scores.items()),
    )


def legacy_crosstab(cards: DataFrame, cluster_ids: tuple[int, ...]) -> DataFrame:
    """Cross-tabulate cards by cluster and rule-based RFM segment, with zero counts, row percentages and a ``Total`` row."""
    counts = {
        str(cluster_id): F.count_if(F.col("cluster_id") == cluster_id)
        for cluster_id in cluster_ids
    }
    counts["Total"] = F.count("*")
    cells = (
        cards.filter(F.col("rfm_segment_id").isNotNull())
        .groupBy("rfm_segment_id")
        .agg(
            F.map_from_arrays(F.lit(list(counts)), F.array(*counts.values())).alias(
                "counts"
            )
        )
        .select("rfm_segment_id", F.explode("counts").alias("segment", "n_cards"))
        .withColumn("row_total", F.sum("n_cards").over(Window.partitionBy("segment")))
    )
    return cells.filter(F.col("row_total") > 0).select(
        "segment",
        "rfm_segment_id",
        "n_cards",
        "row_total",
        percent("n_cards", "row_total").alias("pct_of_row"),
    )


def build_card_records(
    cards: DataFrame,
    names: DataFrame,
    actions: DataFrame,
    playbook: DataFrame,
    economics: EconomicAssumptions,
) -> DataFrame:
    """Build one record per card: persona, headline KPIs, churn risk flag and action, and its segment's campaigns."""
    entries = F.sort_array(F.collect_list(F.struct("entry_no", "title")))
    campaigns = playbook.groupBy("cluster_id").agg(entries["title"].alias("playbook"))
    campaigns = (
        F.broadcast(campaigns)
        if is_small(playbook)
        else hint_sort_merge_join(campaigns)
    )
    win_back_action = (
        actions.filter(F.col("direction") == DOWNGRADE)
        .agg(F.min("action_text"))
        .scalar()
    )
    at_risk = is_dormant(economics) | (
        F.col("discount_ratio") > economics.churn_discount_ratio
    )
    return (
        with_persona_names(cards, names)
        .join(campaigns, "cluster_id", "left")
        .select(
            "card_code",
            "cluster_id",
            "persona_name",
            *HEADLINE_KPIS,
            at_risk.alias("churn_risk"),
            F.when(at_risk, win_back_action).alias("churn_action"),
            F.coalesce("playbook", F.array().cast("array<string>")).alias("playbook"),
        )
    )
