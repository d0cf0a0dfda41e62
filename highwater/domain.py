"""Domain constants for flood-risk assessment: factors, features, risk levels and thresholds."""

# The twenty rated factors. Their order is the tie-breaker wherever factors are ranked.
FACTORS = (
    "monsoon_intensity",
    "topography_drainage",
    "river_management",
    "deforestation",
    "urbanization",
    "climate_change",
    "dams_quality",
    "siltation",
    "agricultural_practices",
    "encroachments",
    "ineffective_disaster_preparedness",
    "drainage_systems",
    "coastal_vulnerability",
    "landslides",
    "watersheds",
    "deteriorating_infrastructure",
    "population_score",
    "wetland_loss",
    "inadequate_planning",
    "political_factors",
)

# Valid rating range, and the default imputed for a missing rating.
MIN_RATING = 0.0
MAX_RATING = 15.0
DEFAULT_RATING = 5.0

# Reporting categories for factors; unlisted factors fall under land use.
CATEGORIES = {
    "meteorology": ("monsoon_intensity", "climate_change", "coastal_vulnerability"),
    "hydrology": (
        "topography_drainage",
        "river_management",
        "watersheds",
        "landslides",
    ),
    "infrastructure": (
        "dams_quality",
        "drainage_systems",
        "deteriorating_infrastructure",
        "political_factors",
    ),
    "preparedness": ("ineffective_disaster_preparedness",),
}
OTHER_CATEGORY = "land_use"

# Each index is the mean of its member factors.
INDICES = {
    "environmental_risk": (
        "monsoon_intensity",
        "landslides",
        "deteriorating_infrastructure",
    ),
    "infrastructure_vulnerability": ("siltation", "drainage_systems"),
    "anthropogenic_pressure": (
        "urbanization",
        "deforestation",
        "encroachments",
        "wetland_loss",
    ),
    "hydrometeorological_risk": (
        "monsoon_intensity",
        "climate_change",
        "coastal_vulnerability",
    ),
}

# Factor pairs that are multiplied to form interaction features.
INTERACTION_PAIRS = (
    ("monsoon_intensity", "urbanization"),
    ("deforestation", "river_management"),
    ("climate_change", "dams_quality"),
    ("siltation", "agricultural_practices"),
    ("topography_drainage", "monsoon_intensity"),
)

# Stress features: a load-to-capacity ratio, or the product of two compounding loads.
STRESS_FEATURES = {
    "water_stress": ("monsoon_intensity", "/", "topography_drainage"),
    "infra_gap": ("urbanization", "/", "dams_quality"),
    "eco_damage": ("deforestation", "*", "climate_change"),
    "siltation_pressure": ("siltation", "/", "river_management"),
    "preparedness_deficit": (
        "ineffective_disaster_preparedness",
        "/",
        "drainage_systems",
    ),
}
DIVISION_EPSILON = 1e-6

DERIVED_FEATURES = (
    *INDICES,
    *(f"{a}_x_{b}" for a, b in INTERACTION_PAIRS),
    *STRESS_FEATURES,
)
DOMAIN_FEATURES = (*INDICES, *STRESS_FEATURES)
FEATURES = (*FACTORS, *DERIVED_FEATURES)

# Row-wise aggregates leak the target, so they must never be used as model inputs.
ROW_AGGREGATE_COLUMNS = (
    "aggregate_hazard_index",
    "row_sum",
    "row_mean",
    "row_std",
    "row_min",
    "row_max",
)
LEAKAGE_THRESHOLD = 0.85

# The target column, its three risk levels, and the upper bounds of Low and Medium used by the stored models.
TARGET = "flood_probability"
RISK_LEVELS = ("Low", "Medium", "High")
RISK_LEVEL_THRESHOLDS = (0.475, 0.52)

# The survey key, and the label assigned during splitting using thresholds fitted on the training set.
KEY = "survey_id"
LABEL = "risk_level"

# Every model appends these columns; predictions below the confidence threshold are served as UNCERTAIN.
PROBABILITY_COLUMNS = ("p_low", "p_medium", "p_high")
CONFIDENCE_THRESHOLD = 0.65
UNCERTAIN = "UNCERTAIN"

SIGNIFICANCE_LEVEL = 0.05
SEED = 42
