"""DuckDB SQL equivalent of the live profiles and events over the complete feed."""

from tillwise.plans.modelling_sql import CARDS_CTE
from tillwise.plans.replay_sql import EVENTS_CTE
from tillwise.streaming.intake_sql import ACCEPTED_CTE

_FEED_REPLAY_CTE = f"""
{ACCEPTED_CTE}, {CARDS_CTE}, tickets AS (
    SELECT *, row_number() OVER (PARTITION BY card_code ORDER BY received_at, message_no) AS step_no,
        if(ticket_date <= DATE '2025-09-30', 'simulation_jul_sep', 'simulation_oct_dec') AS phase
    FROM (SELECT *, make_timestamp(epoch_us(sold_at))::DATE AS ticket_date FROM accepted)
    WHERE ticket_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
), applied AS (
    SELECT card_code, ticket_id, phase, ticket_date, step_no, line_no,
        if(phase = 'simulation_jul_sep', DATE '2025-09-30', DATE '2025-12-31') - ticket_date AS recency,
        greatest(line.sales_eur, 0) AS sales, greatest(line.discount_eur, 0) AS discount, 1 AS visits,
        if(lower(channel) LIKE '%estore%' OR lower(channel) LIKE '%online%', 1, 0) AS online_visits
    FROM (SELECT *, unnest(basket) AS line, generate_subscripts(basket, 1) AS line_no FROM tickets)
), {EVENTS_CTE}
"""

LIVE_PROFILES_SQL = f"""
WITH {_FEED_REPLAY_CTE}
SELECT card_code, monetary, frequency, avg_basket, discount_ratio, pct_estore, recency_days, step_no AS n_tickets,
    message_no AS last_message_no, to_cluster AS cluster_id
FROM steps JOIN tickets USING (card_code, step_no) QUALIFY step_no = max(step_no) OVER (PARTITION BY card_code)
"""

LIVE_EVENTS_SQL = f"""
WITH {_FEED_REPLAY_CTE}
SELECT message_no, events.* EXCLUDE (step_no) FROM events JOIN tickets USING (card_code, step_no)
"""
