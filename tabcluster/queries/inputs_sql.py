"""DuckDB expressions and CTEs shared by the SQL queries."""

from collections.abc import Sequence

from tabcluster.food import CATEGORY_COLUMNS, DATA_COLUMNS, PANEL_WIDTH, PRODUCT_COLUMNS

_SPACE = r"[ \t\n\x0B\f\r]*"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim_sql(expr: str) -> str:
    """Build an expression that strips leading and trailing ASCII whitespace."""
    return f"regexp_replace({expr}, '^{_SPACE}|{_SPACE}$', '', 'g')"


def missing(expr: str) -> str:
    """Build a predicate that matches null or the string NaN."""
    return (
        f"({expr} IS NULL OR regexp_full_match({expr}, '{_SPACE}[nN][aA][nN]{_SPACE}'))"
    )


def parse_float_sql(expr: str) -> str:
    """Build an expression that parses a decimal string as a 32-bit float and widens it to a double.

    The result is null for non-decimal strings and on overflow.
    """
    parsed = f"TRY_CAST({trim_sql(expr)} AS FLOAT)"
    is_decimal = f"regexp_full_match({expr}, '{_SPACE}{_DECIMAL}{_SPACE}')"
    return f"CASE WHEN {is_decimal} AND isfinite({parsed}) THEN {parsed}::DOUBLE END"


def names(columns: Sequence[str]) -> str:
    """Build a subquery that lists each ``column_name`` with its zero-based ``column_no``."""
    return f"(SELECT unnest({list(columns)}) AS column_name, unnest(range({len(columns)})) AS column_no)"


def cells(table: str, columns: Sequence[str], passthrough: str = "") -> str:
    """Build an unpivot subquery with ``column_name``, ``column_no``, ``value`` and the ``passthrough`` expressions."""
    return f"""(SELECT unnest({list(columns)}) AS column_name, unnest(range({len(columns)})) AS column_no,
                       unnest([{", ".join(columns)}]) AS value, {passthrough} FROM {table})"""


def lines(table: str, text_expr: str, passthrough: str = "") -> str:
    """Build a subquery that splits text into one row per ``line``, with the ``passthrough`` expressions."""
    newline_pattern = r"\r\n|\n|\r"
    split_expr = f"string_split_regex(regexp_replace({text_expr}, '({newline_pattern})$', ''), '{newline_pattern}')"
    return f"(SELECT unnest({split_expr}) AS line, {passthrough} FROM {table} WHERE {text_expr} <> '')"


ROW_TEXT = "concat_ws(',', {}) AS row_text".format(
    ", ".join(
        f"""coalesce('"' || replace({name}, '"', '""') || '"', '')"""
        for name in PRODUCT_COLUMNS
    )
)

VERSION = "CASE WHEN regexp_full_match(last_modified_t, '[0-9]{1,18}') THEN last_modified_t::BIGINT ELSE -1 END"

RETAINED_CELLS = f"""
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM food_products),
data_cells AS MATERIALIZED (SELECT * FROM {cells("numbered", DATA_COLUMNS, "row_id, code, creator")}),
kept_columns AS MATERIALIZED (
    SELECT column_name, column_no, column_name IN {CATEGORY_COLUMNS} AS is_category
    FROM {names(DATA_COLUMNS)} LEFT JOIN data_cells USING (column_name, column_no)
    GROUP BY ALL HAVING 2 * count(row_id) FILTER ({missing("value")}) <= count(row_id)),
kept_cells AS MATERIALIZED (
    SELECT *, {parse_float_sql("value")} AS number FROM data_cells JOIN kept_columns USING (column_name, column_no))"""

FEATURES = f"""{RETAINED_CELLS},
usable_cells AS MATERIALIZED (
    SELECT * FROM kept_cells
    QUALIFY bool_and(value IS NOT NULL AND (is_category OR number IS NOT NULL)) OVER (PARTITION BY row_id)),
features AS MATERIALIZED (
    SELECT *, concat_ws('_', column_name, category) AS feature,
           row_number() OVER (ORDER BY is_category, column_no, category)::INT AS feature_no
    FROM (SELECT DISTINCT column_name, column_no, is_category, if(is_category, value, NULL) AS category
          FROM usable_cells)),
matrix AS MATERIALIZED (
    SELECT row_id, code, feature_no, feature, f.is_category,
           if(f.is_category, (c.value = category)::DOUBLE, number) AS value
    FROM usable_cells c JOIN features f USING (column_name)),
scaler AS MATERIALIZED (
    SELECT feature_no, feature, avg(value) AS mean,
           if(min(value) = max(value), 0, stddev_samp(value)) AS deviation,
           count(*) FILTER (value <> 0) AS nonzero_rows
    FROM matrix GROUP BY ALL),
scaled_matrix AS (
    SELECT matrix.*, if(deviation = 0, 0, value / deviation) AS scaled
    FROM matrix JOIN scaler USING (feature_no))"""

PANELS = f"""
panels AS MATERIALIZED (
    SELECT * REPLACE (readings::DOUBLE[] AS readings) FROM nutrient_panels
    WHERE len(readings) = {PANEL_WIDTH} AND len(list_filter(readings, lambda x: isfinite(x))) = {PANEL_WIDTH}),
panel_values AS (
    SELECT panel_id, generate_subscripts(readings, 1)::INT AS reading_no, unnest(readings) AS value FROM panels)"""


def sq_distance(left: str, right: str) -> str:
    """Build an expression for the squared Euclidean distance between two lists of readings."""
    return (
        "("
        + " + ".join(
            f"({left}[{i}] - {right}[{i}]) ** 2" for i in range(1, PANEL_WIDTH + 1)
        )
        + ")"
    )


LABELLED_PANELS = f"""{PANELS},
assignments AS MATERIALIZED (
    SELECT panels.*, set_name, centre_id, {sq_distance("readings", "centre")} AS sq_distance
    FROM panels, start_centres
    QUALIFY row_number() OVER (PARTITION BY panel_id, set_name ORDER BY sq_distance, centre_id) = 1),
labelled AS (SELECT * FROM assignments WHERE set_name = 'k4')"""
