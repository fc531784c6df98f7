"""DuckDB SQL reference queries for ``targeting``, computed directly from the lines without bitmaps."""

from tillwise.plans.ingest_sql import LINES_CTE

_MEMBERS_CTE = f"""
{LINES_CTE}, monthly AS (
    SELECT * FROM (
        SELECT DISTINCT card_code, date_trunc('month', transaction_date)::DATE AS sales_month,
            unnest(['all', 'axe=' || axe, 'market=' || market, 'channel=' || channel]) AS audience
        FROM lines WHERE card_code IS NOT NULL
    ) WHERE audience IS NOT NULL
), members AS (SELECT DISTINCT card_code, audience FROM monthly)
"""

AUDIENCE_SIZES_SQL = f"""
WITH {_MEMBERS_CTE}
SELECT sales_month, audience, count(*) AS n_cards FROM monthly GROUP BY ALL
"""

AUDIENCE_OVERLAPS_SQL = f"""
WITH {_MEMBERS_CTE}, sizes AS (SELECT audience, count(*) AS n FROM members GROUP BY ALL), shared AS (
    SELECT one.audience, other.audience AS other_audience, count(*) AS n
    FROM members one JOIN members other USING (card_code) GROUP BY ALL
)
SELECT one.audience, other.audience AS other_audience, one.n AS n_cards, other.n AS other_cards,
    coalesce(shared.n, 0) AS shared_cards, 100 * shared_cards / one.n AS shared_pct,
    coalesce(shared.n, 0) / one.n / other.n * (SELECT n FROM sizes WHERE audience = 'all') AS lift
FROM sizes one JOIN sizes other ON one.audience <> other.audience
    LEFT JOIN shared ON shared.audience = one.audience AND shared.other_audience = other.audience
WHERE 'all' NOT IN (one.audience, other.audience)
"""

SKINCARE_WITHOUT_FRAGRANCE_SQL = f"""
WITH {_MEMBERS_CTE}
SELECT card_code FROM members WHERE audience = 'axe=SKINCARE'
EXCEPT SELECT card_code FROM members WHERE audience = 'axe=FRAGRANCE'
"""
