"""DuckDB SQL equivalents of ``quality``."""

from tillwise.plans.ingest_sql import (
    LINES_CTE,
    normalise_code_sql,
    parse_number_sql,
    parse_us_date_sql,
)

CELLS_CTE = """
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ticket_lines) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
"""

COLUMN_PROFILE_SQL = f"""
WITH {CELLS_CTE}
SELECT column_name, count(*) AS n_rows, count(*) - count(nullif(cell, '')) AS n_missing,
    100 * n_missing / n_rows AS pct_missing, count(DISTINCT nullif(cell, '')) AS n_distinct
FROM cells WHERE column_name <> 'row_no' GROUP BY column_name
"""

LINES_OVERVIEW_SQL = f"""
SELECT count(*) AS n_rows,
    count(DISTINCT nullif(card_code, '')) AS n_cards,
    count(DISTINCT nullif(ticket_id, '')) AS n_tickets,
    min({parse_us_date_sql("transaction_date")}) AS first_date,
    max({parse_us_date_sql("transaction_date")}) AS last_date,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM ticket_lines)) AS n_repeated
FROM ticket_lines
"""

DEFECT_COUNTS_SQL = f"""
WITH {CELLS_CTE}, issues(column_name, issue) AS (
    VALUES ('axe', 'typo'), ('first_axe', 'typo'), ('gender', 'sentinel'), ('age_category', 'missing'),
        ('age_generation', 'missing'), ('transaction_date', 'unreadable'),
        ('sales_eur', 'unreadable'), ('sales_eur', 'negative'), ('discount_eur', 'unreadable'),
        ('discount_eur', 'negative'), ('quantity', 'unreadable'), ('quantity', 'negative')
)
SELECT column_name, issue,
    count(*) FILTER (CASE
        WHEN issue = 'typo' THEN trim(cell, ' ') = 'MAEK UP'
        WHEN issue = 'sentinel' THEN cell = '99999'
        WHEN issue = 'missing' THEN coalesce(cell, '') = ''
        WHEN issue = 'negative' THEN {parse_number_sql("cell")} < 0
        WHEN column_name = 'transaction_date' THEN {parse_us_date_sql("cell")} IS NULL
        ELSE {parse_number_sql("cell")} IS NULL END) AS n_rows,
    100 * n_rows / count(*) AS pct_rows
FROM issues JOIN cells USING (column_name) GROUP BY column_name, issue
"""

AXE_SPELLINGS_SQL = f"""
WITH {CELLS_CTE}
SELECT column_name, cell AS raw_axe, if(trim(cell, ' ') = 'MAEK UP', 'MAKE UP', nullif(trim(cell, ' '), '')) AS axe,
    count(*) AS n_lines, 100 * count(*) / (SELECT count(*) FROM ticket_lines) AS pct_lines
FROM cells WHERE column_name IN ('axe', 'first_axe') GROUP BY column_name, cell
"""

LINE_RULES_SQL = f"""
WITH {CELLS_CTE}
SELECT *, n_violations = 0 AS passed FROM (
    SELECT 'min_rows' AS rule, '*' AS column_name, (count(*) = 0)::BIGINT AS n_violations FROM ticket_lines
    UNION ALL
    SELECT 'required', wanted, (wanted NOT IN (SELECT column_name FROM cells))::BIGINT
    FROM unnest(['card_code', 'ticket_id', 'transaction_date', 'sales_eur', 'discount_eur', 'quantity']) t(wanted)
    UNION ALL
    SELECT 'filled', column_name, count(*) - count(nullif(cell, '')) FROM cells
    WHERE column_name IN ('row_no', 'card_code', 'ticket_id', 'transaction_date', 'sales_eur') GROUP BY column_name
)
"""

CARD_CODE_SPELLINGS_SQL = f"""
SELECT raw_code, canonical_code, n_lines, count(*) OVER (PARTITION BY canonical_code) AS n_spellings,
    canonical_code IN (SELECT card_code FROM card_profiles) AS has_profile
FROM (
    SELECT *, {normalise_code_sql("raw_code")} AS canonical_code
    FROM (SELECT card_code AS raw_code, count(*) AS n_lines FROM ticket_lines GROUP BY ALL)
    WHERE trim(raw_code, ' ') <> ''
)
"""

SPLIT_OVERLAP_SQL = f"""
WITH {LINES_CTE},
    train AS (SELECT card_code FROM lines WHERE transaction_date < DATE '2025-07-01'),
    test AS (SELECT card_code FROM lines WHERE transaction_date >= DATE '2025-07-01')
SELECT *,
    coalesce(100 * shared_cards / nullif(train_cards, 0), 0) AS pct_of_train,
    coalesce(100 * shared_cards / nullif(test_cards, 0), 0) AS pct_of_test
FROM (
    SELECT (SELECT count(*) FROM train) AS train_lines,
        (SELECT count(*) FROM test) AS test_lines,
        (SELECT count(DISTINCT card_code) FROM train) AS train_cards,
        (SELECT count(DISTINCT card_code) FROM test) AS test_cards,
        (SELECT count(card_code) FROM (FROM train INTERSECT FROM test)) AS shared_cards
)
"""
