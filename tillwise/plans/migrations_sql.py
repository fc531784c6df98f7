"""DuckDB SQL equivalents of the ``migrations`` jobs."""

from tillwise.plans.modelling_sql import CARDS_CTE

TRANSITION_COUNTS_SQL = """
SELECT from_cluster, to_cluster, count(event_no) AS n_events
FROM (
    SELECT cluster_id AS from_cluster, unnest((SELECT list(cluster_id) FROM segment_centroids)) AS to_cluster
    FROM segment_centroids
) LEFT JOIN migration_log USING (from_cluster, to_cluster)
GROUP BY from_cluster, to_cluster
"""

RATE_BY_ORIGIN_SQL = f"""
WITH {CARDS_CTE}
SELECT *, 100 * n_migrated / n_cards AS migration_pct FROM (
    SELECT cluster_id, n_cards, 100 * n_cards / sum(n_cards) OVER () AS pct_cards,
        (SELECT count(DISTINCT card_code) FROM migration_log WHERE from_cluster = cluster_id) AS n_migrated
    FROM (SELECT cluster_id, count(*) AS n_cards FROM cards GROUP BY cluster_id)
)
"""

_EVENT_METRICS_SQL = """
    count(*) AS n_events, 100 * count(*) / (SELECT count(*) FROM migration_log) AS pct_events,
    count(DISTINCT card_code) AS n_cards, min(event_date) AS first_date, max(event_date) AS last_date
    FROM migration_log
"""
BREAKDOWN_SQL = f"""
SELECT 'total' AS dimension, 'all' AS item, {_EVENT_METRICS_SQL} HAVING count(*) > 0
UNION ALL SELECT 'direction', direction, {_EVENT_METRICS_SQL} GROUP BY 2
UNION ALL SELECT 'month', strftime(event_date, '%Y-%m'), {_EVENT_METRICS_SQL} GROUP BY 2
UNION ALL SELECT 'phase_type', phase || '/' || event_type, {_EVENT_METRICS_SQL} GROUP BY 2
UNION ALL (
    SELECT 'flow', from_cluster || '>' || to_cluster, {_EVENT_METRICS_SQL} WHERE from_cluster IS NOT NULL
    GROUP BY from_cluster, to_cluster ORDER BY n_events DESC, from_cluster, to_cluster LIMIT 10
)
"""

TIMELINE_SQL = """
WITH days AS (
    SELECT direction, unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM migration_log WHERE direction IN ('upgrade', 'downgrade', 'lateral') GROUP BY direction
)
SELECT direction, event_date, count(event_no) AS n_events,
    sum(count(event_no)) OVER (PARTITION BY direction ORDER BY event_date)::BIGINT AS cumulative_events
FROM days LEFT JOIN migration_log USING (direction, event_date) GROUP BY direction, event_date
"""

CARD_HISTORIES_SQL = """
SELECT history.*, action_text AS alert_action FROM (
    SELECT event_no, card_code, row_number() OVER (PARTITION BY card_code ORDER BY event_date, event_no) AS step_no,
        event_date, from_cluster, to_cluster, direction, phase, count(*) OVER (PARTITION BY card_code) AS n_migrations,
        first(direction) OVER (PARTITION BY card_code ORDER BY event_date DESC, event_no DESC) AS last_direction
    FROM migration_log WHERE event_type = 'migration'
) history
LEFT JOIN (FROM crm_actions WHERE direction IN ('upgrade', 'downgrade')) alerts ON alerts.direction = last_direction
"""

CONTACTS_SQL = """
WITH events AS (SELECT min(event_no) AS event_no, * EXCLUDE (event_no) FROM migration_log GROUP BY ALL)
SELECT event_no, card_code, rule_no, if(rule_no IS NULL, fallback.action_text, rule.action_text) AS action_text,
    if(rule_no IS NULL, fallback.contact_channel, rule.contact_channel) AS contact_channel,
    event_date + coalesce(delay_days, 0) AS due_date
FROM events
    LEFT JOIN migration_rules rule
        ON rule.from_cluster IS NOT DISTINCT FROM events.from_cluster AND rule.to_cluster = events.to_cluster
    LEFT JOIN crm_actions fallback ON fallback.direction = events.direction
WHERE rule_no IS NOT NULL OR fallback.direction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_no ORDER BY rule_no) = 1
"""

SAVINGS_CTE = f"""
{CARDS_CTE}, spends AS (SELECT cluster_id AS from_cluster, avg(monetary) AS spend FROM cards GROUP BY cluster_id),
terms(direction, retention_48h, retention_30d, cost) AS (
    VALUES ('downgrade', 0.18, 0.32, 3.5), ('upgrade', 0.08, 0.22, 2.0), ('lateral', 0.05, 0.14, 1.2)
), savings AS (
    SELECT *, origin_spend * retention_48h * 0.35 AS saving_48h, origin_spend * retention_30d * 0.35 AS saving_30d,
        cost::DOUBLE AS crm_cost, saving_30d / crm_cost AS roi
    FROM (
        SELECT *, coalesce(spend, (SELECT avg(monetary) FROM cards)) AS origin_spend
        FROM migration_log JOIN terms USING (direction) LEFT JOIN spends USING (from_cluster)
    )
)
"""

EVENT_SAVINGS_SQL = f"""
WITH {SAVINGS_CTE}
SELECT event_no, card_code, direction, origin_spend, saving_48h, saving_30d, crm_cost, roi FROM savings
"""

CAMPAIGN_RETURNS_SQL = f"""
WITH {SAVINGS_CTE}, days AS (
    SELECT direction, unnest((
        SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY) FROM migration_log
    ))::DATE AS as_of_date
    FROM terms
)
SELECT *, saving_30d - crm_cost AS net_gain, 100 * net_gain / nullif(crm_cost, 0) AS net_roi_pct,
    saving_48h - 0.6 * saving_30d AS quick_gain
FROM (
    SELECT as_of_date, days.direction, count(event_no) AS n_events, coalesce(sum(saving_48h), 0) AS saving_48h,
        coalesce(sum(saving_30d), 0) AS saving_30d, coalesce(sum(crm_cost), 0) AS crm_cost,
        coalesce(avg(roi), 0) AS mean_roi
    FROM days LEFT JOIN savings ON savings.direction = days.direction AND event_date <= as_of_date
    GROUP BY as_of_date, days.direction
)
"""

CHURN_ALERTS_SQL = f"""
WITH {SAVINGS_CTE}, origins AS (
    SELECT from_cluster, count(DISTINCT card_code) AS n_cards,
        count(*) * coalesce(any_value(spend), 0) * 0.32 * 0.35 AS recoverable
    FROM savings WHERE direction = 'downgrade' AND from_cluster IS NOT NULL GROUP BY from_cluster
)
SELECT from_cluster, row_number() OVER (ORDER BY recoverable DESC, from_cluster)::INT AS rank_no,
    coalesce(persona_name, 'Cluster ' || from_cluster) AS persona_name, n_cards, recoverable
FROM origins LEFT JOIN persona_names ON cluster_id = from_cluster QUALIFY rank_no <= 3
"""

COSTLIEST_DOWNGRADES_SQL = f"""
WITH {SAVINGS_CTE}
SELECT event_no, row_number() OVER (ORDER BY origin_spend DESC, event_no)::INT AS rank_no, card_code, from_cluster,
    to_cluster, origin_spend, saving_30d, roi
FROM savings WHERE direction = 'downgrade' QUALIFY rank_no <= 10
"""
