"""DuckDB SQL reference queries for ``replay``, using a simple per-card window over individual lines."""

from tillwise.operators.replay import ROLLING_FEATURES
from tillwise.plans.features_sql import MEAN_LINE_INDEX_CTE, MONTHLY_TOTAL_INDEX_CTE
from tillwise.plans.ingest_sql import LINES_CTE
from tillwise.plans.modelling_sql import CARDS_CTE, NEAREST_CLUSTER_SQL
from tillwise.schemas import FEATURES

_STATIC_FEATURES = [
    name for name in FEATURES if name not in (*ROLLING_FEATURES, "tenure_days")
]
_GROWING_TENURE_SQL = """coalesce(profiles.tenure_days, 0) + greatest(0, coalesce(
    ticket_date - DATE '2024-09-30' + profiles.recency_days,
    ticket_date - min(ticket_date) OVER (PARTITION BY card_code)
))"""

# Derives ``states``, ``steps`` and ``events`` from ``applied``, which has one row per line: card_code, ticket_id,
# phase, ticket_date, step_no, line_no (within the ticket), recency, sales, discount, visits and online_visits.
_EVENTS_TEMPLATE = f"""
running AS (
    SELECT applied.*, coalesce(p.monetary * p.discount_ratio, 0) AS stored_discount,
        coalesce(p.monetary, 0) + sum(sales) OVER so_far AS spend,
        coalesce(p.frequency, 0) + sum(visits) OVER so_far AS n_visits,
        coalesce(p.frequency * p.pct_estore, 0) + sum(online_visits) OVER so_far AS n_online
    FROM applied LEFT JOIN profiles p USING (card_code)
    WINDOW so_far AS (PARTITION BY card_code ORDER BY step_no, line_no)
), states AS (
    SELECT card_code, ticket_id, phase, ticket_date, step_no, spend AS monetary, n_visits AS frequency,
        spend / n_visits AS avg_basket,
        if(spend = 0, 0, (stored_discount + sum(if(spend = 0, 0, discount)) OVER so_far) / spend) AS discount_ratio,
        n_online / n_visits AS pct_estore, recency::DOUBLE AS recency_days
    FROM running WINDOW so_far AS (PARTITION BY card_code ORDER BY step_no, line_no)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY card_code, step_no)
), whole_states AS (
    SELECT states.*, {{tenure}} AS tenure_days, {", ".join(_STATIC_FEATURES)}
    FROM states LEFT JOIN profiles USING (card_code)
), state_points AS (
    SELECT card_code, step_no, list((coalesce(value, 0) - feature_mean) / feature_scale ORDER BY feature_pos) AS point
    FROM (FROM whole_states UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURES)})))
        JOIN segment_scaler USING (feature)
    GROUP BY card_code, step_no
), steps AS (
    SELECT states.*, to_cluster,
        coalesce(lag(to_cluster) OVER (PARTITION BY card_code ORDER BY step_no), cluster_id) AS from_cluster
    FROM states JOIN (SELECT *, {NEAREST_CLUSTER_SQL} AS to_cluster FROM state_points) USING (card_code, step_no)
        LEFT JOIN cards USING (card_code)
), events AS (
    SELECT card_code, ticket_id, phase, ticket_date AS event_date, from_cluster, to_cluster,
        CASE WHEN to_cluster < from_cluster THEN 'upgrade' WHEN to_cluster > from_cluster THEN 'downgrade'
            ELSE 'new_client' END AS direction,
        if(from_cluster IS NULL, 'new_client_assignment', 'migration') AS event_type, step_no
    FROM steps WHERE from_cluster <> to_cluster OR (from_cluster IS NULL AND phase = 'simulation_oct_dec')
)
"""
EVENTS_CTE = _EVENTS_TEMPLATE.format(tenure="profiles.tenure_days")

_INPUTS_CTE = f"""
{LINES_CTE}, {CARDS_CTE}, {MEAN_LINE_INDEX_CTE}, {MONTHLY_TOTAL_INDEX_CTE},
neutral_index AS (SELECT month_no, 1 AS season_index FROM mean_line_index),
replayed AS (
    SELECT *, min(transaction_date) OVER ticket AS ticket_date, first(row_no) OVER ticket AS first_row_no,
        row_number() OVER ticket AS line_no, max(online) OVER (PARTITION BY card_code, ticket_id, phase) AS any_online
    FROM (
        SELECT *, if(transaction_date <= DATE '2025-09-30', 'simulation_jul_sep', 'simulation_oct_dec') AS phase,
            if(phase = 'simulation_jul_sep', DATE '2025-09-30', DATE '2025-12-31') - transaction_date AS recency,
            if(lower(channel) LIKE '%estore%' OR lower(channel) LIKE '%online%', 1, 0) AS online
        FROM lines
        WHERE card_code IS NOT NULL AND ticket_id IS NOT NULL
            AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
    ) WINDOW ticket AS (PARTITION BY card_code, ticket_id, phase ORDER BY transaction_date, row_no)
)
"""


def _build_replay_ctes(
    index_name: str = "mean_line_index",
    per_ticket: bool = False,
    events: str = EVENTS_CTE,
) -> str:
    visits_expr, online_column = (
        ("(line_no = 1)::INT", "any_online") if per_ticket else ("1", "online")
    )
    return f"""
    applied AS (
        SELECT card_code, ticket_id, phase, ticket_date, line_no, recency, discount_eur AS discount,
            dense_rank() OVER (PARTITION BY card_code ORDER BY ticket_date, first_row_no) AS step_no,
            sales_eur / if(phase = 'simulation_oct_dec' AND season_index > 0, season_index, 1) AS sales,
            {visits_expr} AS visits, visits * {online_column} AS online_visits
        FROM replayed JOIN {index_name} ON month_no = month(ticket_date)
    ), {events}
    """


PROFILE_STATES_SQL = f"WITH {_INPUTS_CTE}, {_build_replay_ctes()} SELECT * FROM states"
MIGRATION_EVENTS_SQL = (
    f"WITH {_INPUTS_CTE}, {_build_replay_ctes()} SELECT * EXCLUDE (step_no) FROM events"
)
NUMBERED_EVENTS_SQL = f"""
WITH {_INPUTS_CTE}, {_build_replay_ctes()}
SELECT row_no AS event_no, events.* EXCLUDE (step_no)
FROM events JOIN (FROM replayed WHERE line_no = 1) USING (card_code, ticket_id, phase)
"""
GROWING_TENURE_EVENTS_SQL = f"""
WITH {_INPUTS_CTE}, {_build_replay_ctes(events=_EVENTS_TEMPLATE.format(tenure=_GROWING_TENURE_SQL))}
SELECT events.* EXCLUDE (step_no), tenure_days FROM events JOIN whole_states USING (card_code, step_no)
"""


def _build_current_feature_sql(name: str) -> str:
    replayed_arg = f"latest.{name}, " if name in ROLLING_FEATURES else ""
    return f"coalesce({replayed_arg}cards.{name}, 0) AS {name}"


MERGED_PROFILES_SQL = f"""
WITH {_INPUTS_CTE}, {_build_replay_ctes()}
SELECT card_code, {", ".join(map(_build_current_feature_sql, FEATURES))}, cards.cluster_id AS initial_cluster,
    coalesce(to_cluster, cards.cluster_id) AS cluster_id, coalesce(step_no, 0) AS n_replayed,
    CASE WHEN cards.cluster_id IS NULL THEN 'inserted' WHEN step_no IS NULL THEN 'unchanged' ELSE 'updated' END
        AS change_kind
FROM cards FULL JOIN (FROM steps QUALIFY step_no = max(step_no) OVER (PARTITION BY card_code)) latest USING (card_code)
"""


def _build_event_counts_sql(correction: str, index_name: str) -> str:
    return f"""(
    WITH {_build_replay_ctes(index_name)}
    SELECT '{correction}' AS correction, phase, count(*) FILTER (event_type = 'migration') AS n_migrations,
        count(*) FILTER (direction = 'upgrade') AS n_upgrades,
        count(*) FILTER (direction = 'downgrade') AS n_downgrades,
        count(DISTINCT card_code) FILTER (event_type = 'migration') AS n_migrated_cards,
        count(*) FILTER (event_type = 'new_client_assignment') AS n_new_cards
    FROM unnest(['simulation_jul_sep', 'simulation_oct_dec']) phases(phase) LEFT JOIN events USING (phase)
    GROUP BY phase
    )"""


CORRECTION_EFFECT_SQL = f"""
WITH {_INPUTS_CTE}
SELECT * FROM {_build_event_counts_sql("none", "neutral_index")}
UNION ALL SELECT * FROM {_build_event_counts_sql("mean_line", "mean_line_index")}
UNION ALL SELECT * FROM {_build_event_counts_sql("monthly_total", "monthly_total_index")}
"""

PRECURSOR_SIGNALS_SQL = f"""
WITH {_INPUTS_CTE}, {_build_replay_ctes()}
SELECT dimension, item, row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, item)::INT AS rank_no,
    count(*) AS n_lines, 100 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS pct_lines
FROM lines UNPIVOT (item FOR dimension IN (axe, brand, market))
WHERE transaction_date >= DATE '2025-07-01' AND card_code IN (SELECT card_code FROM events)
GROUP BY dimension, item QUALIFY dimension <> 'brand' OR rank_no <= 15
"""

VALUE_TIER_EVENTS_SQL = f"""
WITH RECURSIVE {_INPUTS_CTE}, {_build_replay_ctes(per_ticket=True)}, spends AS (
    SELECT cluster_id, coalesce(avg(monetary), 0) AS spend
    FROM segment_centroids LEFT JOIN cards USING (cluster_id) GROUP BY cluster_id
), leaders(spend) AS (
    SELECT max(spend) FROM spends
    UNION SELECT (SELECT max(spend) FROM spends WHERE spends.spend < leaders.spend * 0.85) FROM leaders
), tiers AS (
    SELECT cluster_id, (SELECT count(*) FROM leaders WHERE leaders.spend >= spends.spend) AS tier FROM spends
)
SELECT events.* EXCLUDE (step_no) REPLACE (
    CASE WHEN target.tier < origin.tier THEN 'upgrade' WHEN target.tier > origin.tier THEN 'downgrade'
        WHEN target.tier = origin.tier THEN 'lateral' ELSE 'new_client' END AS direction
)
FROM events LEFT JOIN tiers origin ON origin.cluster_id = from_cluster
    JOIN tiers target ON target.cluster_id = to_cluster
"""
