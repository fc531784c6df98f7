"""DuckDB SQL equivalent of the ticket intake over the complete feed."""

ACCEPTED_CTE = """
accepted AS (
    SELECT * FROM (SELECT * REPLACE (trim(card_code, ' ') AS card_code) FROM ticket_feed)
    WHERE card_code <> '' AND ticket_id <> '' AND len(basket) > 0
        AND epoch_us(received_at) - epoch_us(sold_at) <= 48 * 3600000000
    QUALIFY row_number() OVER (PARTITION BY card_code, ticket_id, sold_at ORDER BY received_at, message_no) = 1
)
"""

ACCEPTED_TICKETS_SQL = f"""
WITH {ACCEPTED_CTE}
SELECT card_code, ticket_id, sold_at, message_no, received_at, channel, len(basket)::INT AS n_lines,
    list_sum([greatest(line.sales_eur, 0) FOR line IN basket]) AS sales_eur,
    list_sum([greatest(line.discount_eur, 0) FOR line IN basket]) AS discount_eur
FROM accepted
"""
