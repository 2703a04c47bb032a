"""DuckDB SQL for the clustering queries that have a unique expected result."""

from tabcluster.queries.inputs_sql import FEATURES, LABELLED_PANELS

KMEANS_PREDICT = f"""
WITH {LABELLED_PANELS}
SELECT panel_id, centre_id, sq_distance FROM nutrient_panels LEFT JOIN labelled USING (panel_id)"""

# CTEs that compute per-row silhouette scores from entries(set_name, row_id, cluster, position, value).
_SILHOUETTES = """
shapes AS (
    SELECT set_name, cluster AS other, position, count(*) AS size, avg(value) AS mean, var_pop(value) AS spread
    FROM entries GROUP BY ALL),
mean_distances AS (
    SELECT set_name, row_id, cluster, other, size, sum((value - mean) ** 2 + spread) AS distance
    FROM entries JOIN shapes USING (set_name, position) GROUP BY ALL),
sides AS (
    SELECT set_name, row_id, cluster,
           max(distance * size / nullif(size - 1, 0)) FILTER (other = cluster) AS a,
           min(distance) FILTER (other <> cluster) AS b,
           first(other ORDER BY distance, other) FILTER (other <> cluster) AS next_best
    FROM mean_distances GROUP BY ALL),
silhouettes AS (
    SELECT *, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0
                   ELSE (b - a) / greatest(a, b) END AS silhouette
    FROM sides)"""

_PANEL_SILHOUETTES = f"""{LABELLED_PANELS},
entries AS MATERIALIZED (
    SELECT set_name, panel_id AS row_id, centre_id AS cluster, reading_no AS position, value
    FROM assignments JOIN panel_values USING (panel_id)),
{_SILHOUETTES}"""

SILHOUETTE_SCORE = f"""
WITH {FEATURES},
entries AS MATERIALIZED (
    SELECT 'groups' AS set_name, row_id, dense_rank() OVER (ORDER BY pnns_groups_1) AS cluster,
           feature_no AS position, scaled AS value
    FROM scaled_matrix JOIN numbered USING (row_id)),
{_SILHOUETTES}
SELECT count(*) AS row_count, count(DISTINCT cluster) AS clusters, avg(silhouette) AS silhouette FROM silhouettes"""

SILHOUETTE_BY_PANEL = f"""
WITH {_PANEL_SILHOUETTES}
SELECT row_id AS panel_id, cluster AS centre_id, next_best AS other_centre_id, silhouette
FROM silhouettes WHERE set_name = 'k4'"""

COMPARE_CENTRE_SETS = f"""
WITH {_PANEL_SILHOUETTES}
SELECT set_name, count(*)::INT AS k,
       (SELECT count(DISTINCT centre_id) FROM assignments a WHERE a.set_name = c.set_name) AS clusters,
       (SELECT coalesce(sum(sq_distance), 0) FROM assignments a WHERE a.set_name = c.set_name) AS cost,
       (SELECT avg(silhouette) FROM silhouettes s WHERE s.set_name = c.set_name) AS silhouette
FROM start_centres c GROUP BY set_name"""

CLUSTERING_AGREEMENT = f"""
WITH {LABELLED_PANELS},
within AS (
    SELECT set_name, sum(n * (n - 1) // 2) AS pairs
    FROM (SELECT set_name, centre_id, count(panel_id) AS n
          FROM start_centres LEFT JOIN assignments USING (set_name, centre_id) GROUP BY ALL)
    GROUP BY set_name),
shared AS (
    SELECT set_a, set_b, sum(n * (n - 1) // 2) AS pairs
    FROM (SELECT a.set_name AS set_a, b.set_name AS set_b, a.centre_id, b.centre_id, count(*) AS n
          FROM assignments a JOIN assignments b USING (panel_id) GROUP BY ALL)
    GROUP BY set_a, set_b),
totals AS (
    SELECT a.set_name AS set_a, b.set_name AS set_b, coalesce(s.pairs, 0) AS t, a.pairs AS in_a, b.pairs AS in_b,
           (SELECT count(*) * (count(*) - 1) // 2 FROM panels) AS n
    FROM within a JOIN within b ON a.set_name < b.set_name
    LEFT JOIN shared s ON s.set_a = a.set_name AND s.set_b = b.set_name)
SELECT set_a, set_b, t::BIGINT AS pairs_together,
       coalesce(2 * (t * n - in_a * in_b) / nullif((in_a + in_b) * n - 2 * in_a * in_b, 0), 1) AS adjusted_rand
FROM totals"""
