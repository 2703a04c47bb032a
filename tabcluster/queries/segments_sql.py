"""DuckDB SQL for the cluster profiling queries."""

from tabcluster.queries.inputs_sql import LABELLED_PANELS

CLUSTER_PROFILES = f"""
WITH {LABELLED_PANELS},
overall AS (
    SELECT reading_no, avg(value) AS centre, if(min(value) < max(value), stddev_samp(value), NULL) AS unit
    FROM panel_values GROUP BY reading_no)
SELECT centre_id, reading_no, count(*) AS members, avg(value) AS mean, median(value) AS median,
       stddev_samp(value) AS deviation, coalesce((avg(value) - centre) / unit, 0) AS contrast
FROM labelled JOIN panel_values USING (panel_id) JOIN overall USING (reading_no)
GROUP BY centre_id, reading_no, centre, unit"""

CLUSTER_FOOD_GROUPS = f"""
WITH {LABELLED_PANELS}
SELECT centre_id, food_group, count(*) AS panels,
       count(*) / sum(count(*)) OVER (PARTITION BY centre_id) AS cluster_share,
       count(*) / sum(count(*)) OVER (PARTITION BY food_group) AS group_share,
       row_number() OVER (PARTITION BY centre_id ORDER BY count(*) DESC, food_group NULLS LAST) = 1 AS is_dominant
FROM labelled GROUP BY centre_id, food_group"""

CLUSTER_EXEMPLARS = f"""
WITH {LABELLED_PANELS}
SELECT centre_id, row_number() OVER (PARTITION BY centre_id ORDER BY sq_distance, panel_id)::INT AS place,
       panel_id, code, food_group, sq_distance
FROM labelled QUALIFY place <= 10"""

CLUSTER_OUTLIERS = f"""
WITH {LABELLED_PANELS},
cutoffs AS (
    SELECT centre_id, list(sq_distance ORDER BY sq_distance)[(95 * count(*) + 99) // 100] AS cutoff
    FROM labelled GROUP BY centre_id)
SELECT panel_id, centre_id, sq_distance, cutoff
FROM labelled JOIN cutoffs USING (centre_id) WHERE sq_distance > cutoff"""

CLUSTER_MIX_BY_CREATOR = f"""
WITH {LABELLED_PANELS}
SELECT creator, centre_id, count(*) AS panels, count(DISTINCT code) AS products,
       count(*) / sum(count(*)) OVER (PARTITION BY creator) AS share
FROM labelled JOIN (SELECT DISTINCT code, creator FROM food_products) USING (code)
GROUP BY creator, centre_id"""

CLUSTER_TOP_WORDS = rf"""
WITH {LABELLED_PANELS},
words AS (
    SELECT centre_id, unnest(string_split_regex(body, '[ \n\r]')) AS word
    FROM label_texts JOIN labelled USING (panel_id))
SELECT centre_id, row_number() OVER (PARTITION BY centre_id ORDER BY count(*) DESC, word)::INT AS place, word,
       count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY word) AS exclusivity
FROM words WHERE word <> '' GROUP BY centre_id, word QUALIFY place <= 20"""
