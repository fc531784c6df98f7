"""DuckDB SQL equivalents of the exact (non-approximate) reports in ``exploration``."""

from tillwise.plans.ingest_sql import LINES_CTE
from tillwise.plans.modelling_sql import FEATURE_VALUES_CTE, PROFILES_CTE
from tillwise.schemas import FEATURES

_DISTRIBUTION_STATS_SQL = """
    avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
"""

LINE_AMOUNT_STATISTICS_SQL = f"""
WITH {LINES_CTE}
SELECT measure, count(*) AS n_lines, sum(value) AS total, {_DISTRIBUTION_STATS_SQL},
    if(measure = 'quantity', NULL, 100 * sum(value) / (SELECT nullif(sum(sales_eur), 0) FROM lines)) AS pct_of_sales
FROM lines UNPIVOT (value FOR measure IN (sales_eur, discount_eur, quantity, net_spend)) GROUP BY measure
"""

CHANNEL_SUMMARY_SQL = f"""
WITH {LINES_CTE}
SELECT channel, count(DISTINCT ticket_id) AS n_tickets, count(DISTINCT card_code) AS n_cards,
    sum(sales_eur) AS total_sales, sum(sales_eur) FILTER (ticket_id IS NOT NULL) / nullif(n_tickets, 0) AS avg_basket,
    sum(discount_eur) / nullif(total_sales, 0) AS discount_rate
FROM lines WHERE channel IS NOT NULL GROUP BY channel
"""

TOP_AXES_PER_CHANNEL_SQL = f"""
WITH {LINES_CTE}
SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY round(sum(sales_eur), 2) DESC, axe)::INT AS rank_no,
    axe, sum(sales_eur) AS total_sales
FROM lines WHERE channel IS NOT NULL AND axe IS NOT NULL GROUP BY channel, axe QUALIFY rank_no <= 3
"""

AXE_SUMMARY_SQL = f"""
WITH {LINES_CTE}
SELECT axe, row_number() OVER (ORDER BY round(sum(sales_eur), 2) DESC, axe)::INT AS rank_no,
    sum(sales_eur) AS total_sales, count(DISTINCT card_code) AS n_cards, count(DISTINCT ticket_id) AS n_tickets,
    sum(discount_eur) / nullif(total_sales, 0) AS discount_rate, total_sales / nullif(n_tickets, 0) AS avg_basket,
    100 * total_sales / nullif(sum(total_sales) OVER (), 0) AS pct_sales
FROM lines WHERE axe IS NOT NULL GROUP BY axe
"""

TOP_BRANDS_SQL = f"""
WITH {LINES_CTE}
SELECT brand, row_number() OVER (ORDER BY round(sum(sales_eur), 2) DESC, brand)::INT AS rank_no,
    sum(sales_eur) AS total_sales, count(DISTINCT card_code) AS n_cards,
    total_sales / nullif(count(DISTINCT ticket_id), 0) AS avg_basket,
    100 * total_sales / (SELECT nullif(sum(sales_eur), 0) FROM lines) AS pct_sales
FROM lines WHERE brand IS NOT NULL GROUP BY brand QUALIFY rank_no <= 20
"""

PREMIUM_BRANDS_SQL = f"""
WITH {LINES_CTE}, brands AS (
    SELECT brand, sum(sales_eur) / count(DISTINCT ticket_id) AS avg_basket, count(DISTINCT card_code) AS n_cards,
        sum(sales_eur) AS total_sales
    FROM lines WHERE brand IS NOT NULL GROUP BY brand HAVING n_cards >= 100 AND count(ticket_id) > 0
)
SELECT brand, row_number() OVER (ORDER BY avg_basket DESC, brand)::INT AS rank_no, avg_basket, n_cards, total_sales,
    (SELECT sum(sales_eur) / count(DISTINCT ticket_id) FROM lines) AS overall_basket
FROM brands QUALIFY rank_no <= 10
"""

MALE_AXE_SPEND_SQL = f"""
WITH {LINES_CTE}
SELECT axe, row_number() OVER (ORDER BY round(sum(sales_eur), 2) DESC, axe)::INT AS rank_no,
    sum(sales_eur) AS total_sales
FROM lines
WHERE axe IS NOT NULL AND card_code IN (SELECT card_code FROM lines GROUP BY ALL HAVING arg_max(gender, row_no) = 1)
GROUP BY axe
"""

PLACE_RANKINGS_SQL = f"""
WITH {LINES_CTE}, places AS (
    SELECT ranking, place, count(DISTINCT card_code) AS n_cards, count(DISTINCT ticket_id) AS n_tickets,
        sum(sales_eur) AS total_sales, if(ranking = 'store_city', round(total_sales, 2), n_cards) AS score
    FROM lines UNPIVOT (place FOR ranking IN (customer_city, store_city, country_code)) GROUP BY ranking, place
)
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY score DESC, place)::INT AS rank_no,
    place, n_cards, n_tickets, total_sales
FROM places QUALIFY rank_no <= if(ranking = 'customer_city', 15, 10)
"""

FEATURE_STATISTICS_SQL = f"""
WITH {FEATURE_VALUES_CTE}
SELECT feature, count(value) AS n_values, {_DISTRIBUTION_STATS_SQL}, std / nullif(mean, 0) AS cv
FROM feature_values GROUP BY feature
"""


def _build_histograms_sql(binnings: str) -> str:
    return f"""
    WITH {FEATURE_VALUES_CTE}, binnings(feature, n_bins, is_capped, bound) AS (VALUES {binnings}), clipped AS (
        SELECT feature, n_bins, is_capped, least(greatest(coalesce(value, 0), -bound), bound) AS value
        FROM feature_values JOIN binnings USING (feature)
    ), ranges AS (
        SELECT feature, n_bins, min(value) AS low, if(is_capped, quantile_cont(value, 0.99), max(value)) AS cap
        FROM clipped GROUP BY feature, n_bins, is_capped
    ), binned AS (
        SELECT feature, least(value, cap) AS capped,
            if(cap = low, 0, least(floor(n_bins * (capped - low) / (cap - low)), n_bins - 1)) AS bin_no
        FROM clipped JOIN ranges USING (feature, n_bins)
    )
    SELECT feature, bin_no::INT AS bin_no, low + bin_no * (cap - low) / n_bins AS bin_start,
        low + (bin_no + 1) * (cap - low) / n_bins AS bin_end, coalesce(n_cards, 0) AS n_cards,
        capped_mean, capped_median
    FROM (SELECT *, unnest(range(n_bins)) AS bin_no FROM ranges)
        LEFT JOIN (SELECT feature, bin_no, count(*) AS n_cards FROM binned GROUP BY ALL) USING (feature, bin_no)
        JOIN (
            SELECT feature, avg(capped) AS capped_mean, median(capped) AS capped_median FROM binned GROUP BY ALL
        ) USING (feature)
    """


KPI_HISTOGRAMS_SQL = _build_histograms_sql("""
    ('monetary', 60, true, NULL::DOUBLE), ('avg_basket', 60, true, NULL), ('frequency', 60, true, NULL),
    ('recency_days', 60, true, NULL)
""")
BEHAVIOUR_HISTOGRAMS_SQL = _build_histograms_sql("""
    ('icb_score', 50, false, NULL), ('tenure_days', 50, true, NULL), ('avg_days_between_purchases', 50, true, NULL),
    ('trend_spend_monthly', 60, false, 200), ('pct_exclusive', 40, false, NULL), ('pct_selective', 40, false, NULL),
    ('pct_house', 40, false, NULL)
""")

GROUP_COMPARISONS_SQL = f"""
WITH {PROFILES_CTE}, sides AS (
    SELECT 'channel' AS comparison, CASE is_omnichannel WHEN 1 THEN 'a' WHEN 0 THEN 'b' END AS side, * FROM profiles
    UNION ALL SELECT 'axes', CASE WHEN unique_axes > 1 THEN 'a' WHEN unique_axes = 1 THEN 'b' END, * FROM profiles
    UNION ALL SELECT 'gender', CASE gender WHEN 1 THEN 'a' WHEN 2 THEN 'b' END, * FROM profiles
)
SELECT comparison, kpi, count(*) FILTER (side = 'a') AS n_a, count(*) FILTER (side = 'b') AS n_b,
    count(*) FILTER (side IS NULL) AS n_neither, 100 * n_a / count(*) AS pct_a, 100 * n_b / count(*) AS pct_b,
    avg(value) FILTER (side = 'a') AS mean_a, avg(value) FILTER (side = 'b') AS mean_b,
    100 * (mean_a - mean_b) / nullif(mean_b, 0) AS delta_pct
FROM sides UNPIVOT (value FOR kpi IN (monetary, avg_basket, frequency, discount_ratio, icb_score))
GROUP BY comparison, kpi
"""

GENERATION_PROFILE_SQL = f"""
WITH {PROFILES_CTE}
SELECT age_generation, row_number() OVER (ORDER BY avg(monetary) DESC, age_generation)::INT AS rank_no,
    count(*) AS n_cards, avg(monetary) AS monetary, avg(avg_basket) AS avg_basket, avg(frequency) AS frequency,
    avg(discount_ratio) AS discount_ratio, avg(icb_score) AS icb_score
FROM profiles WHERE age_generation IS NOT NULL GROUP BY age_generation
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH {FEATURE_VALUES_CTE}, known AS (
    SELECT *, list_position({list(FEATURES)}, feature) AS place FROM feature_values
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n_cards,
        CASE WHEN isfinite(corr(a.value, b.value)) THEN corr(a.value, b.value) END AS r
    FROM known a JOIN known b ON a.card_code = b.card_code AND a.place < b.place GROUP BY a.feature, b.feature
)
SELECT * EXCLUDE (place), coalesce(abs(r) > 0.5, false) AS is_strong,
    CASE WHEN r IS NOT NULL AND place <= 10 THEN place::INT END AS top_rank
FROM (SELECT *, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature_a, feature_b) AS place FROM pairs)
"""

LEGACY_SEGMENT_PROFILE_SQL = f"""
WITH {PROFILES_CTE}, figures AS (
    SELECT rfm_segment_id, kpi, value, avg(value) OVER (PARTITION BY kpi) AS global_mean
    FROM profiles
    UNPIVOT (value FOR kpi IN (monetary, avg_basket, frequency, recency_days, discount_ratio, pct_estore, icb_score))
), segments AS (
    SELECT rfm_segment_id, kpi, count(*) AS n_cards, 100 * count(*) / (SELECT count(*) FROM profiles) AS pct_cards,
        avg(value) AS mean_value, any_value(global_mean) AS global_mean
    FROM figures WHERE rfm_segment_id IS NOT NULL GROUP BY rfm_segment_id, kpi
)
SELECT *, (mean_value - min(mean_value) OVER same)
    / nullif(max(mean_value) OVER same - min(mean_value) OVER same, 0) AS scaled_value
FROM segments WINDOW same AS (PARTITION BY kpi)
"""

TRAIT_SHARES_SQL = f"""
WITH {PROFILES_CTE}
SELECT *, 100 * n_cards / (SELECT count(*) FROM profiles) AS pct_cards FROM (
    SELECT 'single_brand' AS trait, count(*) AS n_cards FROM profiles WHERE top_brand_share = 1
    UNION ALL SELECT 'high_curiosity', count(*) FROM profiles WHERE icb_score >= 70
    UNION ALL SELECT 'all_online', count(*) FROM profiles WHERE pct_estore = 1
    UNION ALL SELECT 'omnichannel', count(*) FROM profiles WHERE is_omnichannel = 1
    UNION ALL SELECT 'rising', count(*) FROM profiles WHERE trend_spend_monthly > 0
    UNION ALL SELECT 'falling', count(*) FROM profiles WHERE trend_spend_monthly < 0
    UNION ALL SELECT 'axes_' || least(unique_axes, 8)::INT, count(*) FROM profiles GROUP BY ALL
)
"""

CURIOSITY_BANDS_SQL = """
SELECT CASE WHEN icb_score > 70 THEN '70-100' WHEN icb_score > 60 THEN '60-70' WHEN icb_score > 30 THEN '30-60'
    ELSE '0-30' END AS band, count(*) AS n_cards, avg(coalesce(monetary, 0)) AS mean_spend
FROM card_profiles WHERE icb_score > 0 AND icb_score <= 100 GROUP BY band
"""

CURIOSITY_SPEND_FIT_SQL = """
WITH known AS (
    SELECT icb_score, monetary, quantile_cont(monetary, 0.99) OVER () AS cap
    FROM card_profiles WHERE icb_score IS NOT NULL AND monetary IS NOT NULL
), fitted AS (
    SELECT count(*) AS n_cards, any_value(cap) AS spend_cap, count(DISTINCT icb_score) > 1 AND n_cards > 10 AS has_line,
        regr_slope(least(greatest(monetary, 0), cap), icb_score) AS slope,
        regr_intercept(least(greatest(monetary, 0), cap), icb_score) AS intercept, corr(monetary, icb_score) AS r
    FROM known
)
SELECT n_cards, spend_cap, if(has_line, slope, NULL) AS slope, if(has_line, intercept, NULL) AS intercept,
    if(isfinite(r), r, NULL) AS r
FROM fitted
"""

_SECTION_QUERIES = {
    "feature_statistics": FEATURE_STATISTICS_SQL,
    "kpi_histograms": KPI_HISTOGRAMS_SQL,
    "channel_summary": CHANNEL_SUMMARY_SQL,
    "top_axes_per_channel": TOP_AXES_PER_CHANNEL_SQL,
    "card_group_comparisons": GROUP_COMPARISONS_SQL,
    "axe_summary": AXE_SUMMARY_SQL,
    "top_brands": TOP_BRANDS_SQL,
    "premium_brands": PREMIUM_BRANDS_SQL,
    "generation_profile": GENERATION_PROFILE_SQL,
    "male_axe_spend": MALE_AXE_SPEND_SQL,
    "geography_rankings": PLACE_RANKINGS_SQL,
    "feature_correlations": FEATURE_CORRELATIONS_SQL,
    "legacy_segment_profile": LEGACY_SEGMENT_PROFILE_SQL,
}
SECTION_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{section}' AS section, count(*) AS n_rows FROM ({sql})"
    for section, sql in _SECTION_QUERIES.items()
)
