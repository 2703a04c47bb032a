"""DuckDB SQL for the expected output of the storage jobs."""

from tabcluster.food import PRODUCT_COLUMNS
from tabcluster.queries.inputs_sql import LABELLED_PANELS, ROW_TEXT, VERSION

PANEL_SEGMENTS = (
    f"WITH {LABELLED_PANELS} SELECT panel_id, centre_id, sq_distance FROM labelled"
)

CLUSTER_SIZES = f"""
WITH {LABELLED_PANELS}
SELECT centre_id, count(*) AS panels, sum(sq_distance) AS cost FROM labelled GROUP BY centre_id"""

LATEST_EXPERIMENTS = f"""
WITH {LABELLED_PANELS}
SELECT if(set_name = 'k4', 'test', 'baseline') AS experiment_name, panel_id, centre_id
FROM assignments WHERE set_name IN ('k3', 'k4')"""

MERGED_PRODUCTS = f"""
WITH stored AS (SELECT *, {VERSION} AS version FROM food_products),
winners AS (
    SELECT *, {VERSION} AS version FROM product_updates WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY version DESC, update_id DESC) = 1),
applied AS (
    SELECT * FROM winners w WHERE NOT EXISTS (FROM stored s WHERE s.code = w.code AND s.version > w.version))
SELECT code, if(EXISTS (FROM stored s WHERE s.code = a.code), 'replaced', 'inserted') AS outcome, update_id,
       {ROW_TEXT}
FROM applied a
UNION ALL
SELECT code, 'kept', NULL, {ROW_TEXT} FROM stored ANTI JOIN applied USING (code)"""

EXPORT_LINE_AUDIT = rf"""
WITH fields AS (
    SELECT *, regexp_extract_all(line_text || chr(9), '("[^"]*")?[^\t]*\t') AS fields FROM export_lines),
judged AS (
    SELECT file_name, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN regexp_full_match(line_text, '[ \t\x0B\f]*') THEN 'blank'
        WHEN line_text = array_to_string({list(PRODUCT_COLUMNS)}, chr(9)) THEN 'copy'
        WHEN len(list_filter(fields, lambda field: regexp_full_match(field, '"[^"]*'))) > 0 THEN 'unclosed'
        WHEN len(fields) < {len(PRODUCT_COLUMNS)} THEN 'short'
        WHEN len(fields) > {len(PRODUCT_COLUMNS)} THEN 'long'
        ELSE 'good' END AS verdict
    FROM fields)
SELECT file_name, count(*) FILTER (verdict = 'blank') AS blank_lines,
       count(*) FILTER (verdict = 'copy') AS header_copies,
       count(*) FILTER (verdict = 'unclosed') AS unclosed_lines, count(*) FILTER (verdict = 'short') AS short_lines,
       count(*) FILTER (verdict = 'long') AS long_lines, count(*) FILTER (verdict = 'good') AS good_lines
FROM judged GROUP BY file_name"""

LABEL_TEXTS = "SELECT * FROM label_texts"

PRODUCT_ROWS = f"SELECT code, {ROW_TEXT} FROM food_products"

PANEL_REGISTER = "SELECT panel_id, code, food_group FROM nutrient_panels"
