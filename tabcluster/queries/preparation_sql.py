"""DuckDB SQL for the preparation queries."""

from tabcluster.food import (
    CATEGORY_COLUMNS,
    CORE_NUTRIENTS,
    DATA_COLUMNS,
    NUMERIC_COLUMNS,
    PANEL_WIDTH,
)
from tabcluster.queries.inputs_sql import (
    FEATURES,
    RETAINED_CELLS,
    PANELS,
    cells,
    parse_float_sql,
    trim_sql,
)


def _float_casts_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(
        f"TRY_CAST({trim_sql(name)} AS FLOAT) AS {name}" for name in columns
    )


DROP_LISTED_COLUMNS = f"SELECT {', '.join(DATA_COLUMNS)} FROM food_products"

DROP_SPARSE_COLUMNS = f"WITH {RETAINED_CELLS} SELECT code, column_name, value AS raw_value FROM kept_cells"

DROP_INCOMPLETE_ROWS = f"""
SELECT code, {", ".join(CORE_NUTRIENTS)} FROM food_products
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in CORE_NUTRIENTS)}"""

CLEAN_PRODUCTS = f"{DROP_SPARSE_COLUMNS} QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY row_id)"

REJECTED_ROWS = f"""
WITH {RETAINED_CELLS}
SELECT code, creator, if(value IS NULL, 'incomplete', 'invalid') AS reason, column_name, value AS raw_value
FROM kept_cells WHERE value IS NULL OR (NOT is_category AND number IS NULL)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY value IS NOT NULL, column_no) = 1"""

CAST_TO_FLOAT = f"SELECT code, {_float_casts_sql(NUMERIC_COLUMNS)} FROM food_products"

FILL_MISSING_NUTRIENTS = f"""
WITH parsed AS (
    SELECT code, pnns_groups_2, {", ".join(f"{parse_float_sql(name)} AS {name}" for name in CORE_NUTRIENTS)}
    FROM food_products)
SELECT code, pnns_groups_2,
       {", ".join(
           f"coalesce({name}, median({name}) OVER (PARTITION BY pnns_groups_2), median({name}) OVER ()) AS {name}"
           for name in CORE_NUTRIENTS
       )},
       ({" + ".join(f"(parsed.{name} IS NULL)::INT" for name in CORE_NUTRIENTS)})::INT AS gaps
FROM parsed"""

UNKNOWN_CATEGORY_FLAGS = "SELECT code, {} FROM food_products".format(
    ", ".join(
        f"({name} IS NOT DISTINCT FROM 'unknown')::INT AS {name}_unknown"
        for name in CATEGORY_COLUMNS
    )
)


def _one_hot_string_sql(name: str) -> str:
    vocabulary = f"(SELECT DISTINCT {name} AS category FROM food_products WHERE {name} IS NOT NULL)"
    bit_string = f"string_agg(if(category = p.{name}, '1', '0'), '' ORDER BY category)"
    return f"(SELECT coalesce({bit_string}, '') FROM {vocabulary}) AS {name}_flags"


ONE_HOT_ENCODE = f"SELECT code, {', '.join(map(_one_hot_string_sql, CATEGORY_COLUMNS))} FROM food_products p"

DROP_VECTOR_COLUMNS = f"""
SELECT * FROM (SELECT code, {_float_casts_sql(CORE_NUTRIENTS)} FROM food_products)
WHERE {" AND ".join(f"isfinite({name})" for name in CORE_NUTRIENTS)}"""

ASSEMBLE_FEATURES = f"""
SELECT code, (column_no + 1)::INT AS position, value::DOUBLE AS value
FROM {cells(f"({DROP_VECTOR_COLUMNS})", CORE_NUTRIENTS, "code")}"""

VECTOR_TO_COLUMNS = f"""
WITH {PANELS} SELECT panel_id, {", ".join(f"readings[{i}] AS _{i}" for i in range(1, PANEL_WIDTH + 1))} FROM panels"""

LEADING_READINGS = (
    f"WITH {PANELS} SELECT panel_id, readings[1] AS x, readings[2] AS y FROM panels"
)

STANDARD_SCALE = f"""
WITH {PANELS},
scaler AS (
    SELECT reading_no, avg(value) AS mean, if(min(value) < max(value), stddev_samp(value), NULL) AS deviation
    FROM panel_values GROUP BY reading_no)
SELECT panel_id, reading_no, coalesce(value / deviation, 0) AS scaled,
       coalesce((value - mean) / deviation, 0) AS centred
FROM panel_values JOIN scaler USING (reading_no)"""

SCALER_STATISTICS = f"WITH {FEATURES} SELECT * FROM scaler"

PREPARE_FEATURES = f"""
WITH {FEATURES} SELECT code, feature_no AS position, scaled AS value FROM scaled_matrix WHERE scaled <> 0"""

LOAD_PREPARED_DATASET = f"""
WITH {FEATURES} SELECT code, feature, value, scaled FROM scaled_matrix WHERE value <> 0 OR NOT is_category"""

APPLY_SAVED_PREPARATION = f"""
WITH {FEATURES},
update_cells AS (
    SELECT *, {parse_float_sql("value")} AS number
    FROM {cells("(SELECT DISTINCT * FROM product_updates)", DATA_COLUMNS, "update_id")}
    JOIN kept_columns USING (column_name, column_no)),
usable_updates AS (
    SELECT * FROM update_cells
    QUALIFY bool_and(value IS NOT NULL AND (is_category OR number IS NOT NULL)) OVER (PARTITION BY update_id)),
entries AS (
    SELECT update_id, feature_no, if(f.is_category, 1, number) AS value
    FROM usable_updates u JOIN features f USING (column_name) WHERE NOT f.is_category OR u.value = category)
SELECT update_id, feature, value, if(deviation = 0, 0, value / deviation) AS scaled
FROM entries JOIN scaler USING (feature_no)"""

SPREAD_PRODUCTS = "SELECT code, product_name FROM food_products"

SCALED_FEATURE_SAMPLE = f"""
WITH {FEATURES}
SELECT code, feature, scaled FROM scaled_matrix
WHERE ('0x' || md5('42:' || coalesce(code, ''))[:8])::BIGINT < 0.1 * 2 ** 32"""
