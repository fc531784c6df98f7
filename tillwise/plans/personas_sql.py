"""DuckDB SQL equivalents of ``personas``."""

from tillwise.operators.personas import PROFILE_KPIS
from tillwise.plans.ingest_sql import LINES_CTE
from tillwise.plans.modelling_sql import CARDS_CTE
from tillwise.plans.value_sql import LIFETIME_VALUE_SQL

SEGMENTS_CTE = f"""
{CARDS_CTE}, segments AS (
    SELECT cluster_id, count(*) AS n_cards, 100 * count(*) / sum(count(*)) OVER () AS pct_cards,
        sum(monetary) AS total_spend, 100 * sum(monetary) / nullif(sum(sum(monetary)) OVER (), 0) AS pct_spend,
        row_number() OVER (ORDER BY sum(monetary) DESC, cluster_id)::INT AS spend_rank,
        {", ".join(f"avg({kpi}) AS {kpi}" for kpi in PROFILE_KPIS)}
    FROM cards GROUP BY cluster_id
)
"""
RECOMMENDATIONS_CTE = """
advice AS (
    SELECT cluster_id,
        CASE WHEN pct_estore > 0.5 THEN 'digital' WHEN pct_estore < 0.1 THEN 'in_store' ELSE 'omnichannel' END
            AS channel_advice,
        CASE WHEN discount_ratio > 0.2 THEN 'flash_offers' WHEN pct_exclusive + pct_selective > 0.7 THEN 'premium'
            ELSE 'loyalty_points' END AS offer_advice,
        CASE WHEN recency_days > 90 THEN 'reactivation' WHEN icb_score > 60 THEN 'discovery'
            WHEN frequency < 2 THEN 'onboarding' ELSE 'replenishment' END AS lifecycle_advice
    FROM segments
)
"""

SEGMENT_PROFILES_SQL = f"WITH {SEGMENTS_CTE} SELECT * FROM segments"
RECOMMENDATIONS_SQL = f"WITH {SEGMENTS_CTE}, {RECOMMENDATIONS_CTE} SELECT * FROM advice"

SEGMENT_DELTAS_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT *, coalesce(100 * (mean_value - card_mean) / nullif(abs(card_mean), 0), 0) AS delta_vs_cards_pct,
    coalesce(100 * (mean_value - cluster_mean) / nullif(abs(cluster_mean), 0), 0) AS delta_vs_clusters_pct
FROM (
    SELECT cluster_id, kpi, mean_value, sum(mean_value * n_cards) OVER same / sum(n_cards) OVER same AS card_mean,
        avg(mean_value) OVER same AS cluster_mean
    FROM segments UNPIVOT (mean_value FOR kpi IN ({", ".join(PROFILE_KPIS)})) WINDOW same AS (PARTITION BY kpi)
)
"""


def _build_relative_diff_sql(kpi: str) -> str:
    average = f"avg({kpi}) OVER ()"
    return f"{kpi} := if({average} = 0, 'N/A', printf('%+.1f%%', 100 * ({kpi} - {average}) / {average}))"


PERSONA_CARDS_SQL = f"""
WITH {SEGMENTS_CTE}, {RECOMMENDATIONS_CTE}
SELECT cluster_id, coalesce(persona_name, 'Persona ' || cluster_id) AS persona_name, n_cards, pct_cards, total_spend,
    struct_pack(
        monetary := round(monetary, 2), avg_basket := round(avg_basket, 2), frequency := round(frequency, 2),
        recency_days := round(recency_days, 1), discount_ratio := round(discount_ratio, 4),
        pct_estore := round(pct_estore, 4), icb_score := round(icb_score, 1),
        clv_estimated := round({LIFETIME_VALUE_SQL}, 2)
    ) AS kpis,
    struct_pack(
        {", ".join(map(_build_relative_diff_sql, ("monetary", "avg_basket", "frequency", "recency_days")))},
        discount_ratio := if(avg(discount_ratio) OVER () = 0, 'N/A',
            printf('%+.1f pp', 100 * (discount_ratio - avg(discount_ratio) OVER ())))
    ) AS deltas,
    [channel_advice, offer_advice, lifecycle_advice] AS recommendations
FROM segments JOIN advice USING (cluster_id) LEFT JOIN persona_names USING (cluster_id)
"""


def _build_top_item_sql(dimension: str) -> str:
    return f"""
    SELECT cluster_id, {dimension} AS top_{dimension}, sum(sales_eur) AS top_{dimension}_sales
    FROM lines JOIN cards USING (card_code) WHERE {dimension} IS NOT NULL GROUP BY cluster_id, {dimension}
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY round(sum(sales_eur), 2) DESC, {dimension}) = 1
    """


FAVOURITES_SQL = f"""
WITH {LINES_CTE}, {CARDS_CTE}
SELECT * FROM (SELECT DISTINCT cluster_id FROM cards)
    LEFT JOIN ({_build_top_item_sql("axe")}) USING (cluster_id) LEFT JOIN ({_build_top_item_sql("brand")}) USING (cluster_id)
"""

RADAR_SQL = f"""
WITH {LINES_CTE}, {SEGMENTS_CTE}, families AS (
    SELECT cluster_id, sum(if(axe = 'SKINCARE', sales_eur, 0)) / nullif(sum(sales_eur), 0) AS skincare,
        sum(if(axe = 'FRAGRANCE', sales_eur, 0)) / nullif(sum(sales_eur), 0) AS fragrance
    FROM lines JOIN cards USING (card_code) GROUP BY cluster_id
)
SELECT cluster_id, monetary / greatest(max(monetary) OVER (), 1) AS budget,
    frequency / greatest(max(frequency) OVER (), 1) AS loyalty,
    brand_entropy / greatest(max(brand_entropy) OVER (), 1) AS diversity,
    least((pct_selective + pct_exclusive) / 2, 1) AS premium, least(pct_estore, 1) AS digital,
    least(5 * discount_ratio, 1) AS promo, coalesce(skincare, 0.3) AS skincare, coalesce(fragrance, 0.1) AS fragrance
FROM segments LEFT JOIN families USING (cluster_id)
"""

LEGACY_CROSSTAB_SQL = f"""
WITH {CARDS_CTE}, labelled AS (
    SELECT unnest([cluster_id::VARCHAR, 'Total']) AS segment, rfm_segment_id FROM cards WHERE rfm_segment_id IS NOT NULL
), cells AS (
    SELECT *, unnest((SELECT list(DISTINCT rfm_segment_id) FROM labelled)) AS rfm_segment_id
    FROM (SELECT segment, count(*) AS row_total FROM labelled GROUP BY segment)
)
SELECT segment, rfm_segment_id, coalesce(n, 0) AS n_cards, row_total, 100 * n_cards / row_total AS pct_of_row
FROM cells LEFT JOIN (SELECT *, count(*) AS n FROM labelled GROUP BY ALL) USING (segment, rfm_segment_id)
"""

CARD_RECORDS_SQL = f"""
WITH {CARDS_CTE}
SELECT card_code, cluster_id, coalesce(persona_name, 'Cluster ' || cluster_id) AS persona_name,
    monetary, avg_basket, frequency, recency_days, discount_ratio,
    recency_days > 90 OR discount_ratio > 0.25 AS churn_risk,
    if(churn_risk, (SELECT action_text FROM crm_actions WHERE direction = 'downgrade'), NULL) AS churn_action,
    coalesce(titles, []) AS playbook
FROM cards LEFT JOIN persona_names USING (cluster_id) LEFT JOIN (
    SELECT cluster_id, list(title ORDER BY entry_no) AS titles FROM playbook_entries GROUP BY cluster_id
) USING (cluster_id)
"""
