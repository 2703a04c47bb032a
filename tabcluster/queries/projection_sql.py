"""DuckDB SQL for pairwise feature correlations."""

from tabcluster.queries.inputs_sql import FEATURES

FEATURE_CORRELATION = f"""
WITH {FEATURES}
SELECT a.feature AS feature_a, b.feature AS feature_b,
       if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
FROM matrix a JOIN matrix b ON a.row_id = b.row_id AND a.feature < b.feature
GROUP BY a.feature, b.feature"""
