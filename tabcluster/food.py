"""Column lists, column roles and table schemas for the packaged-food dataset.

Operators take columns and roles as arguments; this module provides the defaults used by the jobs.
"""

from tabcluster.roles import ColumnRoles

# Identifiers, names, URLs and edit history, none of which describe the food itself.
METADATA_COLUMNS = (
    "code",
    "url",
    "creator",
    "created_t",
    "created_datetime",
    "last_modified_t",
    "last_modified_datetime",
    "last_modified_by",
    "product_name",
    "brands",
    "brands_tags",
    "countries",
    "countries_en",
    "countries_tags",
    "states",
    "states_tags",
    "states_en",
    "last_image_t",
    "last_image_datetime",
    "image_url",
    "image_small_url",
    "image_ingredients_url",
    "image_ingredients_small_url",
    "image_nutrition_url",
    "image_nutrition_small_url",
)

# Food group, food subgroup and environmental grade.
CATEGORY_COLUMNS = ("pnns_groups_1", "pnns_groups_2", "ecoscore_grade")

# Contributor account and brand: metadata usable as high-cardinality categorical features (thousands of values).
WIDE_CATEGORY_COLUMNS = ("creator", "brands")

CORE_NUTRIENTS = (
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "proteins_100g",
    "salt_100g",
    "sodium_100g",
)

NUMERIC_COLUMNS = (
    *CORE_NUTRIENTS,
    "fiber_100g",
    "basis_g",
    "completeness",
    "additives_n",
    "processing_level",
    "nutrition_score",
    "serving_quantity",
    "eco_score",
    "scans_n",
    "trans_fat_100g",
    "cholesterol_100g",
    "starch_100g",
    "polyols_100g",
    "alcohol_100g",
    "vitamin_a_100g",
    "vitamin_c_100g",
    "vitamin_d_100g",
    "calcium_100g",
    "iron_100g",
    "potassium_100g",
    "magnesium_100g",
    "zinc_100g",
    "caffeine_100g",
    "carbon_100g",
)

FREE_TEXT_COLUMNS = ("quantity", "packaging", "claims", "ingredients_text")

DATA_COLUMNS = (*CATEGORY_COLUMNS, *NUMERIC_COLUMNS, *FREE_TEXT_COLUMNS)
PRODUCT_COLUMNS = (*METADATA_COLUMNS, *DATA_COLUMNS)

# Columns added to product records by change feeds and streaming ingestion.
PROVENANCE_COLUMNS = ("update_id", "received_at", "file_name")

FOOD_ROLES = ColumnRoles(
    ignored=(*METADATA_COLUMNS, *PROVENANCE_COLUMNS), categorical=CATEGORY_COLUMNS
)

# Number of nutrients measured in a laboratory panel.
PANEL_WIDTH = 12

PRODUCT_SCHEMA = ", ".join(f"{name} string" for name in PRODUCT_COLUMNS)
UPDATE_SCHEMA = f"update_id bigint, received_at timestamp_ntz, {PRODUCT_SCHEMA}"
PANEL_SCHEMA = (
    "panel_id bigint, code string, food_group string, "
    "measured_at timestamp_ntz, received_at timestamp_ntz, readings array<float>"
)

TABLE_SCHEMAS = {
    "food_products": PRODUCT_SCHEMA,
    "product_updates": UPDATE_SCHEMA,
    "nutrient_panels": PANEL_SCHEMA,
    "blend_panels": "panel_id bigint, dish_name string, readings array<float>",
    "export_lines": "file_name string, line_no bigint, line_text string",
    "label_texts": "text_id bigint, panel_id bigint, body string",
    "documents": "doc_id bigint, text string",
    "start_centres": "centre_id bigint, set_name string, centre array<double>",
    "experiment_requests": "request_id bigint, experiment_name string, k string, random_state string",
}
