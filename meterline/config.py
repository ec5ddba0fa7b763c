"""Constants of the building-energy disclosure workflow.

Everything table-agnostic in the library takes column names and thresholds as
arguments; the values below are the defaults the energy jobs pass in.
"""

from __future__ import annotations

# Version of the cleaning and modelling rules. Saved tables and models are
# keyed by it together with the input, so a rule change never reuses results
# computed under the old rules.
RULES_VERSION = 3

# The source's second kind of missing value, next to null.
SENTINEL = "Not Available"

# Quality flags: a row is rejected when a flag holds this text (or is null).
FLAG_REJECT = "Yes"

# Property types with this many first submissions or fewer become OTHER_LABEL.
RARE_TYPE_MAX_ROWS = 10
OTHER_LABEL = "Other"

# One use type arrives with a French label; it is the same type as the English one.
FRENCH_LABEL = "Immeuble à logements multiples"
FRENCH_LABEL_FIX = "Multifamily Housing"

# Outlier cutoff on site EUI: twice 402.7 kBtu/sqft, the highest median EUI of
# any property type. Rows keep site_eui strictly below it.
EUI_CUTOFF = 2 * 402.7

# Right-closed floor-area class edges (sqft): class 1 is <= 53900, 4 is > 135575.
FLOOR_AREA_EDGES = (53900.0, 80000.0, 135575.0)

# Reporting years used for modelling and the held-out validation year.
MODEL_YEARS = (2016, 2017, 2018)
VALIDATION_YEAR = 2019
PANEL_YEARS = (2016, 2017, 2018, 2019)

# Seed of every seeded choice (splits, samples, folds, forests).
SEED = 92

# Test share of the stratified split and the size of the forest tuning sample.
TEST_FRACTION = 0.2
SAMPLE_ROWS = 2000
CV_FOLDS = 10
FOREST_CV_FOLDS = 5

# Tuning grids: CART complexity 0.00001 to 0.00091 in steps of 0.0001; forest
# features per split 5 to 20 at 100 trees; then these forest sizes.
CP_GRID = tuple(round(0.00001 + 0.0001 * i, 5) for i in range(10))
MTRY_GRID = tuple(range(5, 21))
MTRY_TREES = 100
NTREE_GRID = (100, 250, 500, 750, 1000)

# Tree growth limits: rows needed to split, rows per leaf, maximum depth.
CART_MIN_SPLIT = 20
CART_MIN_LEAF = 7
CART_MAX_DEPTH = 30
FOREST_MIN_LEAF = 5

# Raw source field names, in source order.
RAW_FIELDS = (
    "property_id",
    "property_name",
    "nyc_building_identification",
    "year_ending",
    "borough",
    "city",
    "postcode",
    "primary_property_type",
    "year_built",
    "number_of_buildings",
    "energy_star_score",
    "site_eui_kbtu_ft",
    "site_energy_use_kbtu",
    "natural_gas_use_kbtu",
    "electricity_use_grid_purchase",
    "total_ghg_emissions_metric",
    "property_gfa_calculated",
    "parking_gross_floor_area",
    "leed_us_project_id",
    "default_values",
    "temporary_values",
)

# Quality rule: fields that reject a row when null or the sentinel, in the
# order failures are reported, then the flags that reject when null or "Yes".
SENTINEL_RULE_FIELDS = (
    "site_eui_kbtu_ft",
    "property_gfa_calculated",
    "energy_star_score",
    "total_ghg_emissions_metric",
)
FLAG_RULE_FIELDS = ("default_values", "temporary_values")

# Clean panel: (clean name, raw field, type), in table order. Types are
# "string", "year" (first four characters), "int", "double", "parking"
# (sentinel or null -> 0), "leed" (sentinel or null -> 0, else 1).
CLEAN_FIELDS = (
    ("property_id", "property_id", "string"),
    ("year", "year_ending", "year"),
    ("property_name", "property_name", "string"),
    ("bin_number", "nyc_building_identification", "string"),
    ("borough", "borough", "title"),
    ("city", "city", "title"),
    ("postcode", "postcode", "string"),
    ("primary_property_type", "primary_property_type", "string"),
    ("year_built", "year_built", "int"),
    ("number_of_buildings", "number_of_buildings", "int"),
    ("energy_star_score", "energy_star_score", "double"),
    ("site_eui", "site_eui_kbtu_ft", "double"),
    ("site_energy_use", "site_energy_use_kbtu", "double"),
    ("natural_gas_use", "natural_gas_use_kbtu", "double"),
    ("electricity_use", "electricity_use_grid_purchase", "double"),
    ("total_ghg_emissions", "total_ghg_emissions_metric", "double"),
    ("property_gfa", "property_gfa_calculated", "double"),
    ("parking_gfa", "parking_gross_floor_area", "parking"),
    ("leed_project", "leed_us_project_id", "leed"),
)
WEATHER_MEASURES = ("CDD", "HDD", "MeanMaxTemp", "MeanMinTemp")
CLEAN_COLUMNS = tuple(name for name, _, _ in CLEAN_FIELDS) + WEATHER_MEASURES

# Numeric columns of the clean panel.
CLEAN_NUMERIC_COLUMNS = (
    "year",
    "year_built",
    "number_of_buildings",
    "energy_star_score",
    "site_eui",
    "site_energy_use",
    "natural_gas_use",
    "electricity_use",
    "total_ghg_emissions",
    "property_gfa",
    "parking_gfa",
    "leed_project",
) + WEATHER_MEASURES

# Model frame: the target, the categorical predictor and the numeric
# predictors in design order (year leads, the type's indicators follow it).
TARGET = "site_eui"
TYPE_COLUMN = "primary_property_type"
LEADING_NUMERIC = ("year",)
TRAILING_NUMERIC = (
    "year_built",
    "number_of_buildings",
    "energy_star_score",
    "property_gfa",
    "parking_gfa",
    "leed_project",
) + WEATHER_MEASURES
MODEL_FRAME_COLUMNS = ("property_id", "year", TYPE_COLUMN) + TRAILING_NUMERIC + (TARGET,)

# Correlation frame: the numeric predictors and the target, in report order.
CORRELATION_COLUMNS = LEADING_NUMERIC + TRAILING_NUMERIC + (TARGET,)

# Names and report labels of the six methods, in method order:
# (column key, residual-table model name, leaderboard method, leaderboard model).
METHODS = (
    ("mean", "Naive Model", "Method #1", "Naive Model"),
    ("type_mean", "Property Type Averages", "Method #2", "Property Type EUI Averages"),
    ("ols_score", "Linear Regression", "Method #3", "LR - ENERGY STAR Score"),
    ("ols_all", "Multiple Linear Regression", "Method #4", "Mulitple Linear Regression"),
    ("cart", "CART", "Method #5", "CART"),
    ("forest", "Random Forest", "Method #6", "Random Forest"),
)
VALIDATION_METHOD = ("Validation", "Random Forest")

# Prefix that indicator column names carry, and its readable replacement.
INDICATOR_LABEL = "Type = "
