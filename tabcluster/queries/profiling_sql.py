"""DuckDB SQL for the profiling queries."""

from tabcluster.food import (
    CATEGORY_COLUMNS,
    CORE_NUTRIENTS,
    DATA_COLUMNS,
    NUMERIC_COLUMNS,
    PRODUCT_COLUMNS,
)
from tabcluster.queries.inputs_sql import (
    FEATURES,
    RETAINED_CELLS,
    cells,
    missing,
    names,
    parse_float_sql,
)

TABLE_SHAPE = f"SELECT count(*) AS row_count, {len(PRODUCT_COLUMNS)}::BIGINT AS column_count FROM food_products"

PREVIEW_ROWS = """
SELECT row_number() OVER (ORDER BY code, product_name, pnns_groups_1, energy_100g)::INT AS row_no,
       code, product_name, pnns_groups_1, energy_100g
FROM food_products QUALIFY row_no <= 5"""

CLEANING_SHAPES = f"""
WITH {FEATURES},
sizes AS (SELECT (SELECT count(*) FROM food_products) AS all_rows,
                 (SELECT count(DISTINCT row_id) FROM kept_cells WHERE value IS NULL) AS incomplete,
                 (SELECT count(DISTINCT row_id) FROM usable_cells) AS usable,
                 (SELECT count(*) FROM kept_columns) AS kept,
                 (SELECT count(*) FROM kept_columns WHERE NOT is_category)
                     + (SELECT count(*) FROM features WHERE is_category) AS encoded)
SELECT unnest(['raw', 'no_metadata', 'dense_columns', 'complete_rows', 'numeric_rows', 'encoded']) AS stage,
       unnest([all_rows, all_rows, all_rows, all_rows - incomplete, usable, usable]) AS row_count,
       unnest([{len(PRODUCT_COLUMNS)}, {len(DATA_COLUMNS)}, kept, kept, kept, encoded]) AS column_count
FROM sizes"""

MISSING_FLAGS = f"""
SELECT code, {", ".join(f"{missing(name)} AS {name}" for name in CORE_NUTRIENTS)} FROM food_products"""

MISSING_PROFILE = f"""
SELECT column_name, count(one) - count(value) AS null_count, count(value) FILTER ({missing("value")}) AS nan_count,
       null_count + nan_count AS missing_count, missing_count / nullif(count(one), 0) AS missing_share,
       2 * missing_count > count(one) AS is_sparse
FROM {names(PRODUCT_COLUMNS)} LEFT JOIN {cells("food_products", PRODUCT_COLUMNS, "1 AS one")} USING (column_name)
GROUP BY column_name"""

_THRESHOLD_DECISIONS = f"""{RETAINED_CELLS},
gaps AS (
    SELECT column_name, count(row_id) AS all_rows, count(row_id) FILTER ({missing("value")}) AS missing_rows
    FROM {names(DATA_COLUMNS)} LEFT JOIN data_cells USING (column_name) GROUP BY column_name),
verdicts AS (
    SELECT column_name, pct::INT AS threshold_pct, 100 * missing_rows <= pct * all_rows AS is_kept
    FROM gaps, range(10, 100, 10) AS thresholds(pct))"""

MISSING_THRESHOLD_SWEEP = f"""
WITH {_THRESHOLD_DECISIONS}
SELECT threshold_pct, count(*) FILTER (NOT is_kept) AS columns_dropped, count(*) FILTER (is_kept) AS columns_kept
FROM verdicts GROUP BY threshold_pct"""

THRESHOLD_ROW_SURVIVAL = f"""
WITH {_THRESHOLD_DECISIONS}
SELECT threshold_pct, count(DISTINCT column_name) FILTER (is_kept) AS columns_kept,
       (SELECT count(*) FROM food_products) - count(DISTINCT row_id) FILTER (is_kept) AS rows_kept,
       count(DISTINCT column_name) FILTER (is_kept)
           * ((SELECT count(*) FROM food_products) - count(DISTINCT row_id) FILTER (is_kept)) AS cells_kept
FROM verdicts LEFT JOIN (SELECT * FROM data_cells WHERE value IS NULL) USING (column_name)
GROUP BY threshold_pct"""

MISSING_PATTERNS = f"""
SELECT concat({", ".join(f"{missing(name)}::INT" for name in DATA_COLUMNS)}) AS gap_pattern,
       ({" + ".join(f"{missing(name)}::INT" for name in DATA_COLUMNS)})::INT AS missing_columns,
       count(*) AS row_count
FROM food_products GROUP BY ALL"""

DISTINCT_CATEGORIES = f"""
SELECT column_name, value AS category, count(*) AS row_count
FROM {cells("food_products", CATEGORY_COLUMNS)} WHERE value IS NOT NULL GROUP BY ALL"""

ROWS_BY_CREATOR = (
    "SELECT creator, count(*) AS count FROM food_products GROUP BY creator"
)

COMPLETENESS_BY_CREATOR = f"""
WITH {RETAINED_CELLS}
SELECT creator, count(DISTINCT row_id) AS row_count, count(DISTINCT code) AS products,
       avg({missing("value")}::INT) AS missing_share,
       row_count - count(DISTINCT row_id) FILTER (value IS NULL AND is_category IS NOT NULL) AS complete_rows
FROM data_cells LEFT JOIN kept_columns USING (column_name) GROUP BY creator"""

NUTRIENT_SUMMARY_BY_CREATOR = f"""
SELECT creator, column_name, count(*) AS value_count, min(number) AS minimum, max(number) AS maximum,
       avg(number) AS mean, median(number) AS median
FROM (SELECT *, {parse_float_sql("value")} AS number FROM {cells("food_products", CORE_NUTRIENTS, "creator")})
WHERE number IS NOT NULL GROUP BY creator, column_name"""

COLUMN_KIND_PROFILE = f"""
WITH counted AS (
    SELECT column_name, value, count(*) AS copies FROM {cells("food_products", PRODUCT_COLUMNS)}
    WHERE NOT {missing("value")} GROUP BY ALL)
SELECT column_name, coalesce(sum(copies), 0)::BIGINT AS present,
       coalesce(sum(copies) FILTER ({parse_float_sql("value")} IS NOT NULL), 0)::BIGINT AS numbers,
       count(value) AS distinct_values, first(value ORDER BY copies DESC, value) AS top_value,
       coalesce(max(copies), 0) AS top_count, max(length(value))::INT AS max_length
FROM {names(PRODUCT_COLUMNS)} LEFT JOIN counted USING (column_name) GROUP BY column_name"""


def _numeric_stats_sql(table: str) -> str:
    return f"""(
    SELECT column_name, avg({missing("value")}::INT) AS share, avg(number) AS mean,
           if(min(number) < max(number), stddev_samp(number), NULL) AS deviation
    FROM (SELECT *, {parse_float_sql("value")} AS number FROM {cells(table, NUMERIC_COLUMNS)}) GROUP BY column_name)"""


UPDATE_DRIFT = f"""
SELECT column_name, stored.share AS stored_missing, feed.share AS new_missing,
       coalesce(stored.share > 0.5, false) <> coalesce(feed.share > 0.5, false) AS flips,
       stored.mean AS stored_mean, feed.mean AS new_mean, (feed.mean - stored.mean) / stored.deviation AS shift
FROM {names(NUMERIC_COLUMNS)}
LEFT JOIN {_numeric_stats_sql("food_products")} AS stored USING (column_name)
LEFT JOIN {_numeric_stats_sql("(SELECT DISTINCT * FROM product_updates)")} AS feed USING (column_name)"""
