"""DuckDB SQL equivalents of the ``modelling`` jobs that need no fitting or sampling."""

from tillwise.schemas import FEATURES

PROFILES_CTE = f"""
profiles AS (SELECT * REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in FEATURES)}) FROM card_profiles)
"""
FEATURE_VALUES_CTE = f"""
feature_values AS (
    SELECT card_code, feature, value
    FROM card_profiles UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURES)}))
)
"""
NEAREST_CLUSTER_SQL = "(SELECT arg_min(cluster_id, (list_distance(point, centroid), cluster_id)) FROM segment_centroids)"
# ``cards`` adds the scaled feature vector (``point``), nearest cluster and centroid ``distance`` to zero-filled profiles.
CARDS_CTE = f"""
{PROFILES_CTE}, {FEATURE_VALUES_CTE}, points AS (
    SELECT card_code, list((coalesce(value, 0) - feature_mean) / feature_scale ORDER BY feature_pos) AS point
    FROM feature_values JOIN segment_scaler USING (feature) GROUP BY card_code
), cards AS (
    SELECT * EXCLUDE (centroid), list_distance(point, centroid) AS distance
    FROM profiles JOIN (SELECT *, {NEAREST_CLUSTER_SQL} AS cluster_id FROM points) USING (card_code)
        JOIN segment_centroids USING (cluster_id)
)
"""

ASSIGNED_SEGMENTS_SQL = f"""
WITH {CARDS_CTE}
SELECT card_code, cluster_id, distance, coalesce(persona_name, 'Cluster ' || cluster_id) AS persona_name
FROM cards LEFT JOIN persona_names USING (cluster_id)
"""


def _standardise_feature_sql(name: str) -> str:
    return f"""if(min({name}) OVER () = max({name}) OVER (), 0,
        ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS {name}"""


STANDARDISED_FEATURES_SQL = f"""
WITH {PROFILES_CTE} SELECT card_code, {", ".join(map(_standardise_feature_sql, FEATURES))} FROM profiles
"""

VALIDITY_INDICES_SQL = f"""
WITH {CARDS_CTE}, coordinates AS (
    SELECT *, avg(x) OVER (PARTITION BY cluster_id, axis) AS own_mean, avg(x) OVER (PARTITION BY axis) AS grand_mean
    FROM (SELECT card_code, cluster_id, unnest(point) AS x, generate_subscripts(point, 1) AS axis FROM cards)
), offsets AS (
    SELECT cluster_id, sum((x - own_mean) ** 2) AS inside, sum((own_mean - grand_mean) ** 2) AS outside,
        list(own_mean ORDER BY axis) AS centre
    FROM coordinates GROUP BY card_code, cluster_id
), clusters AS (
    SELECT cluster_id, count(*) AS size, sum(inside) AS inside, sum(outside) AS outside, avg(sqrt(inside)) AS spread,
        any_value(centre) AS centre
    FROM offsets GROUP BY cluster_id
)
SELECT sum(size)::BIGINT AS n_cards, count(*)::INT AS n_clusters, (SELECT sum(distance ** 2) FROM cards) AS inertia,
    CASE WHEN n_clusters < 2 THEN NULL WHEN sum(inside) = 0 THEN 1
        ELSE sum(outside) * (n_cards - n_clusters) / (sum(inside) * (n_clusters - 1)) END AS calinski_harabasz,
    avg((
        SELECT max((own.spread + other.spread) / list_distance(own.centre, other.centre))
        FROM clusters other WHERE other.cluster_id <> own.cluster_id
    )) AS davies_bouldin
FROM clusters own
"""


def _build_pair_count_sql(group_cols: str) -> str:
    return f"(SELECT sum(n * (n - 1) // 2)::BIGINT FROM (SELECT count(*) AS n FROM labelled GROUP BY {group_cols}))"


LEGACY_AGREEMENT_SQL = f"""
WITH {CARDS_CTE}, labelled AS (SELECT * FROM cards WHERE rfm_segment_id IS NOT NULL), pairs AS (
    SELECT count(*) AS n_cards, {_build_pair_count_sql("cluster_id")} AS pairs_cluster,
        {_build_pair_count_sql("rfm_segment_id")} AS pairs_legacy,
        {_build_pair_count_sql("cluster_id, rfm_segment_id")} AS pairs_both
    FROM labelled
)
SELECT * EXCLUDE (chance),
    coalesce((pairs_both - chance) / nullif((pairs_cluster + pairs_legacy) / 2 - chance, 0), 1) AS ari
FROM (SELECT *, pairs_cluster::DOUBLE * pairs_legacy / nullif(n_cards * (n_cards - 1) / 2, 0) AS chance FROM pairs)
"""
