"""Domain preset: the column names and constants of the screening workload.

Operators take column names as parameters; the defaults come from here so
one module holds every name that belongs to this particular dataset.
"""

ID = "id"
LABEL = "is_violent_recid"
INCUMBENT_SCORE = "v_decile_score"
GROUP = "race"

# Silver columns, in output order.
SILVER_COLUMNS = [
    "id", "is_violent_recid", "v_decile_score", "race", "age", "sex", "age_cat",
    "juv_fel_count", "juv_misd_count", "priors_count14", "c_charge_degree",
]

# Silver column types (Spark DDL names).
SILVER_TYPES = {
    "id": "bigint", "is_violent_recid": "int", "v_decile_score": "int", "race": "string",
    "age": "int", "sex": "string", "age_cat": "string", "juv_fel_count": "int",
    "juv_misd_count": "int", "priors_count14": "int", "c_charge_degree": "string",
}

# The nine model features, in vector order.
FEATURES = [
    "age", "priors_count14", "juv_fel_count", "juv_misd_count", "is_juvenile_offender",
    "prior_crime_density", "high_prior_count", "charge_severity_score", "sex_binary",
]

# Gold columns, in output order.
GOLD_COLUMNS = [
    "id", "is_violent_recid", "v_decile_score", "race", "age", "priors_count14",
    "juv_fel_count", "juv_misd_count", "is_juvenile_offender", "prior_crime_density",
    "high_prior_count", "charge_severity_score", "sex_binary",
]

# Incumbent score range kept by silver, and the cut-off at which it flags high risk.
SCORE_MIN, SCORE_MAX = 1, 10
INCUMBENT_CUTOFF = 5

# Years of adult history are clamped to 1..14 when computing prior density.
DENSITY_YEARS_CAP = 14
ADULT_AGE = 18
HIGH_PRIOR_THRESHOLD = 3

# Split: seed, test share.
SPLIT_SEED = 42
TEST_FRACTION = 0.2

DEFAULT_MODEL_ID = "fixed_lr_a"
DEFAULT_BASELINE_GROUP = "Birch"
