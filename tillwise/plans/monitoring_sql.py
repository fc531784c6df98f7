"""DuckDB SQL equivalents of ``monitoring``, except for the forecast. Each window is recomputed from ticket lines."""

from tillwise.plans.features_sql import build_period_profiles_sql
from tillwise.plans.ingest_sql import LINES_CTE
from tillwise.plans.modelling_sql import CARDS_CTE
from tillwise.schemas import FEATURES

_FEATURE_COLUMNS_SQL = ", ".join(FEATURES)
# The default windows, preceded by an extra one that supplies the previous segments for the first.
_WINDOWS = (
    ("2024-12-01", "2025-08-31"),
    ("2025-01-01", "2025-09-30"),
    ("2025-02-01", "2025-10-31"),
    ("2025-03-01", "2025-11-30"),
    ("2025-04-01", "2025-12-31"),
)
_SNAPSHOTS_SQL = " UNION ALL ".join(f"""(
    WITH card_profiles AS ({build_period_profiles_sql(first_day, last_day)}), {CARDS_CTE}
    SELECT DATE '{last_day}' AS snapshot_date, card_code, {_FEATURE_COLUMNS_SQL}, cluster_id FROM cards
    )""" for first_day, last_day in _WINDOWS)
_SNAPSHOTS_CTE = f"""
{LINES_CTE}, snapshots AS MATERIALIZED ({_SNAPSHOTS_SQL}), earlier AS (
    SELECT last_day(snapshot_date + 1) AS snapshot_date, card_code, cluster_id AS previous_cluster,
        monetary AS previous_monetary
    FROM snapshots
)
"""

TRAILING_SEGMENTS_SQL = f"""
WITH {_SNAPSHOTS_CTE}
SELECT * FROM snapshots LEFT JOIN earlier USING (snapshot_date, card_code) WHERE snapshot_date >= DATE '2025-09-30'
"""

SEGMENT_FLOWS_SQL = f"""
WITH {_SNAPSHOTS_CTE}
SELECT snapshot_date, previous_cluster AS from_cluster, cluster_id AS to_cluster, count(*) AS n_cards,
    coalesce(sum(previous_monetary), 0) AS spend_before, coalesce(sum(monetary), 0) AS spend_after
FROM snapshots FULL JOIN earlier USING (snapshot_date, card_code)
WHERE snapshot_date BETWEEN DATE '2025-10-31' AND DATE '2025-12-31' GROUP BY ALL
"""

FEATURE_DRIFT_SQL = f"""
WITH later AS (WITH {_SNAPSHOTS_CTE} SELECT * FROM snapshots WHERE snapshot_date >= DATE '2025-09-30'),
stored AS (WITH {CARDS_CTE} SELECT card_code, {_FEATURE_COLUMNS_SQL}, cluster_id FROM cards), sides AS (
    SELECT false AS is_baseline, * FROM later
    UNION ALL SELECT true, * FROM (SELECT DISTINCT snapshot_date FROM later), stored
), deciles AS (
    SELECT measure, [ranked[level * (len(ranked) - 1) // 10 + 1] FOR level IN range(1, 10)] AS edges
    FROM (
        SELECT measure, list(value ORDER BY value) AS ranked
        FROM stored UNPIVOT (value FOR measure IN ({_FEATURE_COLUMNS_SQL})) GROUP BY measure
    )
), binned AS (
    SELECT snapshot_date, measure, is_baseline, value,
        list_sum([(value > edge - 6e-5)::INT + (value > edge + 6e-5)::INT FOR edge IN edges]) AS bin
    FROM (SELECT * FROM sides UNPIVOT (value FOR measure IN ({_FEATURE_COLUMNS_SQL}))) JOIN deciles USING (measure)
    UNION ALL SELECT snapshot_date, 'segment', is_baseline, NULL, cluster_id FROM sides
), sizes AS (
    SELECT snapshot_date, measure, count(*) FILTER (NOT is_baseline) AS n_cards,
        count(*) FILTER (is_baseline) AS n_baseline, avg(value) FILTER (is_baseline) AS baseline_mean,
        avg(value) FILTER (NOT is_baseline) AS mean
    FROM binned GROUP BY ALL HAVING n_baseline > 0
), shares AS (
    SELECT *, greatest(n_later / n_cards, 0.5 / least(n_cards, n_baseline)) AS share,
        greatest(n_stored / n_baseline, 0.5 / least(n_cards, n_baseline)) AS expected
    FROM sizes JOIN (
        SELECT snapshot_date, measure, bin, count(*) FILTER (NOT is_baseline) AS n_later,
            count(*) FILTER (is_baseline) AS n_stored
        FROM binned GROUP BY ALL
    ) USING (snapshot_date, measure)
), indices AS (
    SELECT snapshot_date, measure, n_cards, baseline_mean, mean,
        sum((share - expected) * ln(share / expected)) AS stability_index
    FROM shares GROUP BY ALL
)
SELECT *, CASE WHEN stability_index >= 0.25 THEN 'drifted' WHEN stability_index >= 0.1 THEN 'shifting'
    ELSE 'stable' END AS verdict
FROM indices
"""
