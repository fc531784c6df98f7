"""DuckDB reference SQL for the card directory."""

from tillwise.plans.features_sql import RFM_SQL
from tillwise.plans.modelling_sql import CARDS_CTE

CARD_DIRECTORY_SQL = f"""
WITH {CARDS_CTE}
SELECT card_code, cluster_id, cards.monetary AS stored_spend, coalesce(purchases.monetary, 0) AS spend,
    coalesce(purchases.frequency, 0) AS n_tickets, purchases.recency_days, coalesce(n_moves, 0) AS n_migrations,
    last_direction
FROM cards LEFT JOIN ({RFM_SQL}) purchases USING (card_code) LEFT JOIN (
    SELECT card_code, count(*) AS n_moves, last(direction ORDER BY event_date, event_no) AS last_direction
    FROM migration_log WHERE event_type = 'migration' GROUP BY card_code
) USING (card_code)
"""
