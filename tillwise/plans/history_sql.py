"""DuckDB SQL equivalents of ``history``, computed directly from the transaction lines."""

from tillwise.plans.ingest_sql import LINES_CTE

_CARD_LINES_CTE = f"""
{LINES_CTE}, own AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS sales_month,
        coalesce(regexp_matches(lower(channel), 'estore|online|e-store'), false) AS is_online
    FROM lines WHERE card_code IS NOT NULL
)
"""

MONTHLY_TOTALS_SQL = f"""
WITH {_CARD_LINES_CTE}
SELECT *, sum(sales_eur) OVER (PARTITION BY card_code, dimension, item ORDER BY sales_month) AS sales_to_date
FROM (
    SELECT card_code, sales_month, dimension, item, count(*) AS n_lines, count(*) FILTER (is_online) AS n_online,
        sum(sales_eur) AS sales_eur, sum(discount_eur) AS discount_eur, sum(quantity) AS quantity,
        min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM (SELECT *, '*' AS "all" FROM own)
        UNPIVOT (item FOR dimension IN ("all", ticket_id, brand, axe, market, channel))
    GROUP BY ALL
)
"""

RETENTION_SQL = f"""
WITH {_CARD_LINES_CTE}, cards AS (SELECT list(DISTINCT sales_month) AS months FROM own GROUP BY card_code)
SELECT from_month, to_month, count(*) FILTER (in_first) AS from_cards, count(*) FILTER (in_second) AS to_cards,
    count(*) FILTER (in_first AND in_second) AS shared_cards, 100 * shared_cards / from_cards AS retention_pct,
    count(*) FILTER (in_period) AS period_cards, count(*) FILTER (is_new) AS new_cards,
    count(*) FILTER (is_new AND in_second) AS new_retained
FROM (
    SELECT from_month, to_month, from_month IN months AS in_first, to_month IN months AS in_second,
        from_month = list_min(months) AS is_new,
        len([it FOR it IN months IF it BETWEEN from_month AND to_month]) > 0 AS in_period
    FROM cards, (SELECT DISTINCT sales_month AS from_month FROM own), (SELECT DISTINCT sales_month AS to_month FROM own)
    WHERE from_month <= to_month
) GROUP BY from_month, to_month
"""

WARNING_SIGNALS_SQL = f"""
WITH {_CARD_LINES_CTE}, known AS (SELECT * FROM own WHERE transaction_date <= DATE '2025-12-31'), tickets AS (
    SELECT card_code, ticket_id, min(transaction_date) AS sold, min(row_no) AS ticket_no, bool_or(is_online) AS online,
        sum(sales_eur) AS sales, sum(discount_eur) AS discount
    FROM known WHERE ticket_id IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT card_code, ticket_id, sold, row_number() OVER earlier AS step_no,
        online AND NOT bool_or(online) OVER earlier AS first_online,
        sales > 0 AND discount = 0
            AND round(sum(discount) OVER earlier / nullif(sum(sales) OVER earlier, 0), 9) > 0.2 AS full_price,
        row_number() OVER earlier = 2 AND sold - min(sold) OVER earlier <= 30 AS second_purchase
    FROM tickets
    WINDOW earlier AS (PARTITION BY card_code ORDER BY sold, ticket_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), months AS (
    SELECT card_code, sum(sales_eur) AS spend, max(transaction_date) AS last_date,
        row_number() OVER (PARTITION BY card_code ORDER BY sales_month) AS month_no
    FROM known GROUP BY card_code, sales_month
), signals AS (
    SELECT card_code, signal, arg_min(sold, step_no) AS signal_date, arg_min(ticket_id, step_no) AS ticket_id
    FROM steps UNPIVOT (holds FOR signal IN (first_online, full_price, second_purchase)) WHERE holds GROUP BY ALL
    UNION ALL
    SELECT card_code, 'fading', DATE '2025-12-31', NULL FROM months GROUP BY card_code
    HAVING DATE '2025-12-31' - max(last_date) > 60 AND count(*) >= 3 AND regr_slope(spend, month_no) < -1e-9
    UNION ALL
    SELECT card_code, 'accelerating', DATE '2025-12-31', NULL FROM tickets JOIN card_profiles USING (card_code)
    WHERE icb_score > 60 GROUP BY card_code
    HAVING count(*) FILTER (sold <= DATE '2025-12-31' - 30) BETWEEN 1 AND count(*) / 2
)
SELECT *, signal_date + CASE signal WHEN 'fading' THEN 1 WHEN 'accelerating' THEN 3 WHEN 'full_price' THEN 7 ELSE 0 END
    AS due_date
FROM signals
"""
