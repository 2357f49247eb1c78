"""Customer schema: column names, data types and value constraints."""

CUSTOMER_ID = "customerid"
LABEL = "churn"

# Required header columns for a delivered customer file, spelled as the billing systems export them.
REQUIRED_NAMES = (
    "customerID",
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "tenure",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
    "MonthlyCharges",
    "TotalCharges",
    "Churn",
)

CUSTOMER_COLUMNS = tuple(name.lower() for name in REQUIRED_NAMES)
FEATURES = tuple(name for name in CUSTOMER_COLUMNS if name not in (CUSTOMER_ID, LABEL))

INTEGER_FEATURES = ("seniorcitizen", "tenure")
NUMERIC_FEATURES = (*INTEGER_FEATURES, "monthlycharges", "totalcharges")
TEXT_FEATURES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)
ADD_ONS = (
    "onlinesecurity",
    "onlinebackup",
    "deviceprotection",
    "techsupport",
    "streamingtv",
    "streamingmovies",
)

# All numeric features must be non-negative; these also have an inclusive upper bound.
FEATURE_MAXIMUM = {"seniorcitizen": 1.0}

FEATURE_TYPES = {
    name: (
        "int"
        if name in INTEGER_FEATURES
        else "double" if name in NUMERIC_FEATURES else "string"
    )
    for name in FEATURES
}

DERIVED_TYPES = {
    "tenure_group": "string",
    "avg_monthly_spend": "double",
    "service_count": "int",
    "contract_risk_score": "int",
    "is_digital_only": "int",
}
DERIVED_FEATURES = tuple(DERIVED_TYPES)

# Model inputs in feature vector order: scaled numeric features, then one-hot encoded categorical features.
SCALED_INPUTS = (
    *NUMERIC_FEATURES,
    *(name for name in DERIVED_TYPES if name != "tenure_group"),
)
ENCODED_INPUTS = (*TEXT_FEATURES, "tenure_group")

# Output column for the unrounded churn probability, shared by all model types.
PROBABILITY = "raw_probability"
