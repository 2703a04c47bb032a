"""DuckDB SQL for the exact k-nearest-neighbour graph. It compares all pairs, so it suits small tables only."""

from tabcluster.queries.inputs_sql import PANELS, sq_distance

KNN_GRAPH = f"""
WITH {PANELS},
links AS (
    SELECT a.panel_id AS src, b.panel_id AS dst, sqrt({sq_distance("a.readings", "b.readings")}) AS distance
    FROM panels a JOIN panels b ON a.panel_id <> b.panel_id)
SELECT src, row_number() OVER (PARTITION BY src ORDER BY distance, dst)::INT AS place, dst, distance
FROM links QUALIFY place <= 30"""
