"""DuckDB SQL equivalents of ``features``.

The feature subqueries read from the ``own`` CTE, which holds the in-scope lines with a non-null card code.
"""

from tillwise.plans.ingest_sql import LINES_CTE
from tillwise.schemas import ATTRIBUTES, FEATURES

_RFM_SELECT = """
SELECT card_code, recency_days, frequency, monetary, avg_basket, max_basket, avg_items_per_basket, discount_ratio
FROM (
    SELECT card_code, (DATE '2025-09-30' - max(transaction_date))::INT AS recency_days,
        count(DISTINCT ticket_id) AS frequency, sum(sales_eur / season_index) AS monetary,
        coalesce(sum(discount_eur / season_index) / nullif(monetary, 0), 0) AS discount_ratio
    FROM own GROUP BY card_code
) LEFT JOIN (
    SELECT card_code, avg(sales) AS avg_basket, max(sales) AS max_basket, avg(items) AS avg_items_per_basket
    FROM (
        SELECT card_code, sum(sales_eur / season_index) AS sales, sum(quantity) AS items
        FROM own WHERE ticket_id IS NOT NULL GROUP BY card_code, ticket_id
    ) GROUP BY card_code
) USING (card_code)
"""


def _build_diversity_sql(dimension: str, dimension_plural: str) -> str:
    return f"""
    SELECT card_code, count(item) AS unique_{dimension_plural},
        coalesce(0 - sum(CASE WHEN share > 0 THEN share * log2(share) END), 0) AS {dimension}_entropy,
        coalesce(max(share), 0) AS top_{dimension}_share
    FROM (
        SELECT card_code, item, spend / nullif(sum(spend) OVER (PARTITION BY card_code), 0) AS share
        FROM (
            SELECT card_code, {dimension} AS item, sum(sales_eur) FILTER ({dimension} IS NOT NULL) AS spend
            FROM own GROUP BY ALL
        )
    ) GROUP BY card_code
    """


_DIVERSITY_SELECT = f"""
SELECT *, 40 * coalesce(brand_entropy / nullif(max(brand_entropy) OVER (), 0), 0)
    + 30 * coalesce(axe_entropy / nullif(max(axe_entropy) OVER (), 0), 0)
    + 30 * coalesce(unique_brands / nullif(max(unique_brands) OVER (), 0), 0) AS icb_score
FROM ({_build_diversity_sql("brand", "brands")}) JOIN ({_build_diversity_sql("axe", "axes")}) USING (card_code) JOIN (
    SELECT card_code,
        coalesce(count(DISTINCT ticket_id) FILTER (discount_eur > 0) / nullif(count(DISTINCT ticket_id), 0), 0)
            AS pct_discounted_txn
    FROM own GROUP BY card_code
) USING (card_code)
"""

_CHANNEL_MIX_SELECT = """
SELECT card_code,
    coalesce(
        count(DISTINCT ticket_id) FILTER (regexp_matches(lower(channel), 'estore|online|e-store'))
            / nullif(count(DISTINCT ticket_id), 0), 0) AS pct_estore,
    count(DISTINCT channel) AS nb_channels, (nb_channels >= 2)::INT AS is_omnichannel
FROM own GROUP BY card_code
"""

_MARKET_MIX_SELECT = """
SELECT card_code,
    coalesce(sum(sales_eur) FILTER (market = 'EXCLUSIVE') / nullif(sum(sales_eur), 0), 0) AS pct_exclusive,
    coalesce(sum(sales_eur) FILTER (market = 'SELECTIVE') / nullif(sum(sales_eur), 0), 0) AS pct_selective,
    coalesce(sum(sales_eur) FILTER (market = 'HOUSE') / nullif(sum(sales_eur), 0), 0) AS pct_house
FROM own GROUP BY card_code
"""

_PURCHASE_CADENCE_SELECT = """
SELECT card_code, coalesce(tenure, 0)::INT AS tenure_days, coalesce(mean_gap, 0) AS avg_days_between_purchases,
    coalesce(gap_deviation, 0) AS purchase_regularity,
    if(n_months >= 3 AND abs(slope) > 1e-9, slope, 0) AS trend_spend_monthly
FROM (
    SELECT card_code, count(*) AS n_months, regr_slope(spend, month_no) AS slope
    FROM (
        SELECT card_code, sum(sales_eur) AS spend,
            row_number() OVER (PARTITION BY card_code ORDER BY min(transaction_date)) AS month_no
        FROM own GROUP BY card_code, date_trunc('month', transaction_date)
    ) GROUP BY card_code
) LEFT JOIN (
    SELECT card_code, sum(gap) AS tenure, avg(gap) AS mean_gap, stddev_pop(gap) AS gap_deviation
    FROM (
        SELECT card_code, ticket_date - lag(ticket_date) OVER (PARTITION BY card_code ORDER BY ticket_date) AS gap
        FROM (
            SELECT card_code, min(transaction_date) AS ticket_date
            FROM own WHERE ticket_id IS NOT NULL GROUP BY card_code, ticket_id
        )
    ) GROUP BY card_code
) USING (card_code)
"""

_ATTRIBUTES_SELECT = f"""
SELECT card_code, {", ".join(f"arg_max({name}, row_no) AS {name}" for name in ATTRIBUTES)} FROM own GROUP BY card_code
"""

_PROFILES_SELECT = f"""
SELECT card_code, {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in FEATURES)}, seasonality_weight,
    {", ".join(ATTRIBUTES)}
FROM ({_RFM_SELECT}) JOIN ({_DIVERSITY_SELECT}) USING (card_code) JOIN ({_CHANNEL_MIX_SELECT}) USING (card_code)
    JOIN ({_MARKET_MIX_SELECT}) USING (card_code) JOIN ({_PURCHASE_CADENCE_SELECT}) USING (card_code) JOIN ({_ATTRIBUTES_SELECT}) USING (card_code)
    JOIN (SELECT card_code, avg(season_index) AS seasonality_weight FROM own GROUP BY ALL) USING (card_code)
"""

_UNADJUSTED_LINES_SELECT = (
    "SELECT *, 1 AS season_index FROM lines WHERE card_code IS NOT NULL"
)
_WITH_ALL_LINES = f"WITH {LINES_CTE}, own AS ({_UNADJUSTED_LINES_SELECT})"

RFM_SQL = _WITH_ALL_LINES + _RFM_SELECT
DIVERSITY_SQL = _WITH_ALL_LINES + _DIVERSITY_SELECT
CHANNEL_MIX_SQL = _WITH_ALL_LINES + _CHANNEL_MIX_SELECT
MARKET_MIX_SQL = _WITH_ALL_LINES + _MARKET_MIX_SELECT
PURCHASE_CADENCE_SQL = _WITH_ALL_LINES + _PURCHASE_CADENCE_SELECT
LATEST_ATTRIBUTES_SQL = _WITH_ALL_LINES + _ATTRIBUTES_SELECT

FEATURE_STORE_SQL = f"""
WITH {LINES_CTE}
SELECT 'full' AS feature_set, * EXCLUDE (seasonality_weight) FROM (WITH own AS ({_UNADJUSTED_LINES_SELECT}) {_PROFILES_SELECT})
UNION ALL
SELECT 'train', * EXCLUDE (seasonality_weight)
FROM (WITH own AS ({_UNADJUSTED_LINES_SELECT} AND transaction_date < DATE '2025-07-01') {_PROFILES_SELECT})
"""

PERIOD_PROFILES_SQL = f"""
WITH {LINES_CTE}, own AS ({_UNADJUSTED_LINES_SELECT} AND transaction_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30')
SELECT card_code, {", ".join(FEATURES)} FROM ({_PROFILES_SELECT})
"""


def build_period_profiles_sql(start_date: str, end_date: str) -> str:
    """Build the feature query over ``lines`` for an inclusive date range, with recency relative to ``end_date``."""
    return f"""
    WITH own AS ({_UNADJUSTED_LINES_SELECT} AND transaction_date BETWEEN DATE '{start_date}' AND DATE '{end_date}')
    SELECT * REPLACE (recency_days + (DATE '{end_date}' - DATE '2025-09-30') AS recency_days) FROM ({_PROFILES_SELECT})
    """


MONTHLY_TOTAL_INDEX_CTE = """
monthly_total_index AS (
    SELECT month_no::INT AS month_no, total_sales,
        least(greatest(coalesce(total_sales / nullif(avg(total_sales) OVER (), 0), 1), 0.3), 3) AS season_index
    FROM range(1, 13) months(month_no) LEFT JOIN (
        SELECT month(transaction_date) AS month_no, sum(sales_eur) AS total_sales FROM lines GROUP BY ALL
    ) USING (month_no)
)
"""
MEAN_LINE_INDEX_CTE = """
mean_line_index AS (
    SELECT month_no::INT AS month_no, mean_line_sales,
        coalesce(mean_line_sales / nullif(avg(mean_line_sales) OVER (), 0), 1) AS season_index
    FROM range(1, 13) months(month_no) LEFT JOIN (
        SELECT month(transaction_date) AS month_no, avg(sales_eur) AS mean_line_sales
        FROM lines WHERE transaction_date >= DATE '2025-07-01' GROUP BY ALL
    ) USING (month_no)
)
"""
MONTHLY_TOTAL_INDEX_SQL = (
    f"WITH {LINES_CTE}, {MONTHLY_TOTAL_INDEX_CTE} SELECT * FROM monthly_total_index"
)
MEAN_LINE_INDEX_SQL = (
    f"WITH {LINES_CTE}, {MEAN_LINE_INDEX_CTE} SELECT * FROM mean_line_index"
)

CORRECTED_FEATURE_STORE_SQL = f"""
WITH {LINES_CTE}, {MONTHLY_TOTAL_INDEX_CTE}, own AS (
    SELECT * FROM lines JOIN monthly_total_index ON month_no = month(transaction_date)
    WHERE card_code IS NOT NULL AND transaction_date < DATE '2025-07-01'
)
{_PROFILES_SELECT}
"""

ADJUSTED_LINES_SQL = f"""
WITH {LINES_CTE}, {MONTHLY_TOTAL_INDEX_CTE}
SELECT row_no, card_code, transaction_date, season_index, sales_eur / season_index AS sales_adj,
    discount_eur / season_index AS discount_adj, net_spend / season_index AS net_spend_adj,
    CASE WHEN card_code IS NOT NULL THEN avg(season_index) OVER (PARTITION BY card_code) END AS seasonality_weight
FROM lines JOIN monthly_total_index ON month_no = month(transaction_date)
"""

EQUAL_WEIGHT_CURIOSITY_SQL = """
SELECT *, coalesce(icb_stored, icb_equal) AS icb_used FROM (
    SELECT card_code,
        100 * (coalesce(brand_entropy / nullif(max(brand_entropy) OVER (), 0), 0)
            + coalesce(axe_entropy / nullif(max(axe_entropy) OVER (), 0), 0)
            + coalesce(unique_brands / nullif(max(unique_brands) OVER (), 0), 0)) / 3 AS icb_equal,
        icb_score AS icb_stored
    FROM card_profiles
)
"""
