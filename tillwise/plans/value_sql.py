"""DuckDB SQL reference queries for ``value``."""

from tillwise.plans.ingest_sql import LINES_CTE
from tillwise.plans.modelling_sql import CARDS_CTE, PROFILES_CTE

LIFETIME_VALUE_SQL = """
if(tenure_days <= 0 OR frequency <= 0, 0, avg_basket * frequency / greatest(tenure_days / 365.25, 0.1) * 0.35 * 3)
"""

CARD_LIFETIME_VALUE_SQL = (
    f"WITH {PROFILES_CTE} SELECT card_code, {LIFETIME_VALUE_SQL} AS clv FROM profiles"
)

KPI_TABLE_SQL = f"""
WITH {CARDS_CTE}, members AS (
    SELECT cluster_id::VARCHAR AS segment, coalesce(persona_name, 'Cluster ' || cluster_id) AS persona_name, cards.*
    FROM cards LEFT JOIN persona_names USING (cluster_id)
    UNION ALL SELECT 'global', NULL, * FROM cards
)
SELECT segment, persona_name, count(*) AS n_cards, sum(monetary) AS total_spend, avg(monetary) AS monetary,
    avg(avg_basket) AS avg_basket, avg(frequency) AS frequency, avg(recency_days) AS recency_days,
    avg(discount_ratio) AS discount_ratio, avg(pct_estore) AS pct_estore, avg(icb_score) AS icb_score,
    avg(tenure_days) AS tenure_days, avg({LIFETIME_VALUE_SQL}) AS clv_mean, count(*) FILTER (recency_days > 90) AS n_dormant
FROM members GROUP BY segment, persona_name
"""

SEGMENT_LIFETIME_VALUE_SQL = f"""
WITH {CARDS_CTE}, valued AS (SELECT *, {LIFETIME_VALUE_SQL} AS clv FROM cards)
SELECT cluster_id, row_number() OVER (ORDER BY sum(clv) DESC, cluster_id)::INT AS rank_no, count(*) AS n_cards,
    count(*) / max(count(*)) OVER () AS relative_size, avg(clv) AS clv_mean, median(clv) AS clv_median,
    sum(clv) AS clv_total, avg(monetary) AS mean_spend, avg(frequency) AS mean_frequency,
    clv_mean / nullif(mean_spend, 0) AS clv_to_spend,
    (SELECT sum(clv) / nullif(sum(monetary), 0) FROM valued) AS overall_clv_to_spend,
    row_number() OVER (ORDER BY avg(clv) DESC, cluster_id) = 1 AS is_best
FROM valued GROUP BY cluster_id
"""

SEGMENT_REVENUE_AT_RISK_SQL = f"""
WITH {CARDS_CTE}
SELECT cluster_id, count(*) AS n_cards, count(*) FILTER (recency_days > 90) AS n_dormant,
    100 * n_dormant / n_cards AS pct_dormant, sum(if(recency_days > 90, monetary, 0)) AS dormant_spend,
    100 * dormant_spend / nullif(sum(sum(monetary)) OVER (), 0) AS pct_of_all_spend,
    dormant_spend * 12 / 9 AS annual_risk, count(*) FILTER (trend_spend_monthly < -5) AS n_declining,
    100 * n_declining / n_cards AS pct_declining, sum(if(trend_spend_monthly < -5, monetary, 0)) AS declining_spend
FROM cards GROUP BY cluster_id
"""

REVENUE_AT_RISK_SUMMARY_SQL = f"""
WITH {PROFILES_CTE}
SELECT count(*) AS n_cards, sum(monetary) AS total_spend, count(*) FILTER (recency_days > 90) AS n_dormant,
    sum(if(recency_days > 90, monetary, 0)) AS dormant_spend, count(*) FILTER (trend_spend_monthly < -5) AS n_declining,
    sum(if(trend_spend_monthly < -5, monetary, 0)) AS declining_spend, total_spend / 9 AS monthly_spend,
    dormant_spend / 9 AS monthly_risk, 100 * dormant_spend / nullif(total_spend, 0) AS pct_spend_at_risk,
    n_dormant::DOUBLE * 0.15 * 80 AS reactivation_revenue, n_dormant::DOUBLE * 0.5 AS reactivation_cost,
    reactivation_revenue / nullif(reactivation_cost, 0) AS reactivation_roi
FROM profiles
"""

LAPSED_CTE = f"""
{LINES_CTE}, {PROFILES_CTE}, lapsed AS (
    SELECT card_code, monetary, recency_days
    FROM profiles ANTI JOIN (SELECT card_code FROM lines WHERE transaction_date >= DATE '2025-07-01') USING (card_code)
)
"""
LAPSED_CARDS_SQL = f"WITH {LAPSED_CTE} SELECT * FROM lapsed"


def _build_headline_row_sql(scope: str, condition: str) -> str:
    events = f"FROM migration_log WHERE {condition}"
    return f"""
    SELECT '{scope}' AS scope, count(*) AS n_cards, sum(monetary) AS total_spend,
        CASE WHEN total_spend >= 1e6 THEN printf('%.2fM €', total_spend / 1e6)
            WHEN total_spend >= 1e3 THEN printf('%.1fK €', total_spend / 1e3)
            ELSE printf('%.0f €', total_spend) END AS total_spend_label,
        avg(monetary) AS mean_spend, avg(avg_basket) AS mean_basket, (SELECT count(*) FROM lapsed) AS n_lapsed,
        (SELECT coalesce(sum(lapsed.monetary), 0) FROM lapsed) AS spend_at_risk,
        (SELECT count(*) {events} AND event_type <> 'new_client_assignment') AS n_migrations,
        (SELECT count(*) {events} AND direction = 'upgrade') AS n_upgrades,
        (SELECT count(*) {events} AND direction = 'downgrade') AS n_downgrades,
        (SELECT count(*) {events} AND event_type = 'new_client_assignment') AS n_new_cards,
        (SELECT count(DISTINCT migration_log.card_code) {events}) / count(*) AS migration_rate
    FROM profiles
    """


HEADLINE_METRICS_SQL = f"""
WITH {LAPSED_CTE}
{_build_headline_row_sql("jul_sep", "event_date <= DATE '2024-09-30'")} UNION ALL {_build_headline_row_sql("jul_dec", "true")}
"""


def _build_lever_sql(
    name: str, base_filter: str, spend_quantile: float, conversion_rate: float
) -> str:
    return f"""
    SELECT '{name}' AS lever, any_value(threshold) AS spend_threshold, count(*) FILTER ({base_filter}) AS n_base,
        count(*) FILTER ({base_filter} AND monetary > threshold) AS n_targets, avg(monetary) FILTER ({base_filter}) AS mean_base,
        avg(monetary) FILTER (NOT {base_filter}) AS mean_other, mean_other - mean_base AS gain_per_card,
        gain_per_card * n_targets * {conversion_rate} AS extra_revenue
    FROM (SELECT *, quantile_cont(monetary, {spend_quantile}) OVER () AS threshold FROM profiles)
    """


LEVERS_CTE = f"""
{PROFILES_CTE}, levers AS (
    {_build_lever_sql("cross_axe", "unique_axes = 1", 0.6, 0.2)} UNION ALL {_build_lever_sql("omnichannel", "is_omnichannel = 0", 0.5, 0.1)}
)
"""
GROWTH_POTENTIAL_SQL = f"WITH {LEVERS_CTE} SELECT * FROM levers"

ACTION_PRIORITIES_SQL = f"""
WITH {LEVERS_CTE}, actions(action_name, priority, n_targets, revenue, cost, planned_roi) AS (
    SELECT 'reactivation', 1, count(*), count(*)::DOUBLE * 0.15 * 80, count(*)::DOUBLE * 0.5, 24::DOUBLE
    FROM profiles WHERE recency_days > 90
    UNION ALL SELECT lever, 2, n_targets, extra_revenue, n_targets * 0.1 * 5, 8 FROM levers WHERE lever = 'omnichannel'
    UNION ALL SELECT lever, 3, n_targets, extra_revenue, n_targets * 0.2 * 10, 6 FROM levers WHERE lever = 'cross_axe'
    UNION ALL SELECT 'retention', 4, count(*), 0.3 * coalesce(sum(monetary), 0), count(*) * 2, 5.5
    FROM profiles WHERE trend_spend_monthly < -5
)
SELECT *, revenue / nullif(cost, 0) AS computed_roi, sum(revenue) FILTER (priority <= 3) OVER () AS total_potential
FROM actions
"""
