"""Default configuration values."""

SEED = 42
TEST_FRACTION = 0.2

# Columns with a higher fraction of missing values are dropped instead of imputed.
MAX_MISSING_SHARE = 0.5

THRESHOLD = 0.5
MIN_ROC_AUC = 0.75
MIN_RECALL = 0.60

EXPERIMENT_NAME = "churn_prediction"
SERVED_MODEL = "best_model"
REGISTERED_MODEL = "churn_best_model"
