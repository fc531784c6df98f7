"""DuckDB SQL equivalents of the ``lifecycle`` jobs that need no fitting. Silhouettes use all pairwise card distances."""

from tillwise.plans.modelling_sql import CARDS_CTE

CARD_FITS_SQL = f"""
WITH {CARDS_CTE}, mean_distances AS (
    SELECT one.card_code, one.cluster_id, other.cluster_id AS other_id,
        avg(list_distance(one.point, other.point) ** 2) FILTER (one.card_code <> other.card_code) AS distance
    FROM cards one, cards other GROUP BY ALL
), fits AS (
    SELECT card_code, cluster_id, arg_min(other_id, (distance, other_id)) FILTER (other_id <> cluster_id) AS runner_up,
        min(distance) FILTER (other_id = cluster_id) AS own_distance,
        min(distance) FILTER (other_id <> cluster_id) AS other_distance
    FROM mean_distances GROUP BY card_code, cluster_id
), scored AS (
    SELECT *, CASE WHEN runner_up IS NOT NULL
        THEN coalesce((other_distance - own_distance) / nullif(greatest(other_distance, own_distance), 0), 0)
        END AS silhouette
    FROM fits
)
SELECT *, avg(silhouette) OVER (PARTITION BY cluster_id) AS cluster_silhouette,
    avg(silhouette) OVER () AS overall_silhouette
FROM scored
"""

MODEL_SHEET_SQL = f"""
WITH {CARDS_CTE}
SELECT cluster_id, feature, feature_pos, feature_mean, feature_scale, centroid[feature_pos] AS scaled_centre,
    scaled_centre * feature_scale + feature_mean AS centre, coalesce(n, 0) AS n_cards, card_mean
FROM (SELECT * FROM segment_centroids, segment_scaler) LEFT JOIN (
    SELECT cluster_id, feature, count(*) AS n, avg(coalesce(value, 0)) AS card_mean
    FROM cards JOIN feature_values USING (card_code) GROUP BY ALL
) USING (cluster_id, feature)
"""
