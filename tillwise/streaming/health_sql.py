"""DuckDB SQL equivalent of the hourly health metrics over the complete feed."""

from tillwise.streaming.intake_sql import ACCEPTED_CTE

HOURLY_METRICS_SQL = f"""
WITH {ACCEPTED_CTE}, messages AS (
    SELECT DISTINCT ON (message_no) to_timestamp(floor(epoch_us(received_at) / 3600000000) * 3600) AS hour_start,
        list_sum([greatest(line.sales_eur, 0) FOR line IN basket]) AS sales,
        CASE
            WHEN (trim(card_code, ' ') <> '' AND ticket_id <> '' AND sold_at NOT NULL AND len(basket) > 0) IS NOT TRUE
                THEN 'invalid'
            WHEN epoch_us(received_at) - epoch_us(sold_at) > 48 * 3600000000 THEN 'late'
            WHEN message_no IN (SELECT message_no FROM accepted) THEN 'accepted'
            ELSE 'resent' END AS kind
    FROM ticket_feed
)
SELECT hour_start, count(*) AS n_messages, count(*) FILTER (kind = 'accepted') AS n_accepted,
    count(*) FILTER (kind = 'resent') AS n_resent, count(*) FILTER (kind = 'late') AS n_late,
    count(*) FILTER (kind = 'invalid') AS n_invalid,
    coalesce(sum(sales) FILTER (kind = 'accepted'), 0) AS accepted_sales,
    coalesce(sum(sales) FILTER (kind = 'late'), 0) AS late_sales
FROM messages GROUP BY hour_start
"""
