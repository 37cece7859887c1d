"""The telecom customer schema, its allowed levels and the business defaults.

Operators take column names as arguments; this module is the one preset that
names the telecom columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

ID = "customerID"
LABEL = "Churn"

# Allowed levels of the text columns (exact, case-sensitive).
YES_NO = ["Yes", "No"]
ADDON_LEVELS = ["Yes", "No", "No internet service"]
DOMAINS: dict[str, list[str]] = {
    "gender": ["Male", "Female"],
    "Partner": YES_NO,
    "Dependents": YES_NO,
    "PhoneService": YES_NO,
    "MultipleLines": ["Yes", "No", "No phone service"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": ADDON_LEVELS,
    "OnlineBackup": ADDON_LEVELS,
    "DeviceProtection": ADDON_LEVELS,
    "TechSupport": ADDON_LEVELS,
    "StreamingTV": ADDON_LEVELS,
    "StreamingMovies": ADDON_LEVELS,
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": YES_NO,
    "PaymentMethod": [
        "Electronic check",
        "Mailed check",
        "Bank transfer (automatic)",
        "Credit card (automatic)",
    ],
}
TEXT_COLUMNS = list(DOMAINS)
LABEL_LEVELS = ["Yes", "No"]
SENIOR_LEVELS = [0, 1]

# Training contract ranges; the scoring contract allows tenure to 100.
TENURE_RANGE = (0, 72)
REQUEST_TENURE_RANGE = (0, 100)

# Column order of the raw labelled extract, as delivered.
RAW_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn",
]
FEATURE_FIELDS = [c for c in RAW_COLUMNS if c not in (ID, LABEL)]

_TYPES = {"SeniorCitizen": IntegerType(), "tenure": IntegerType(), "MonthlyCharges": DoubleType()}
RAW_SCHEMA = StructType([StructField(c, _TYPES.get(c, StringType()), True) for c in RAW_COLUMNS])

# Service columns counted by num_services (InternetService is not one of them).
SERVICE_COLUMNS = [
    "PhoneService", "MultipleLines", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
]
ADDON_COLUMNS = [
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
]

NUMERIC_FEATURES = ["tenure", "MonthlyCharges", "TotalCharges", "avg_monthly_spend", "charge_increase_ratio", "num_services"]
BASE_CATEGORICAL = [
    "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod",
]
ENGINEERED_CATEGORICAL = ["tenure_bucket", "has_protection_bundle", "is_auto_pay", "is_month_to_month", "fiber_no_support"]
CATEGORICAL_FEATURES = BASE_CATEGORICAL + ENGINEERED_CATEGORICAL
PROTECTED = ["gender", "SeniorCitizen"]

# Tenure buckets: right-closed month ranges and their labels.
TENURE_BUCKETS = [(0, 6, "0-6m"), (7, 12, "7-12m"), (13, 24, "13-24m"), (25, 48, "25-48m"), (49, 72, "49-72m")]
TENURE_BUCKET_LABELS = [b[2] for b in TENURE_BUCKETS]
CONTRACT_LEVELS = DOMAINS["Contract"]

# Campaign economics.
OFFER_COST = 50.0
SUCCESS_RATE = 0.30
VALUE_MONTHS = 12
FLAT_VALUE = 780.0
CHAMPION_THRESHOLD = 0.1882
FAIRNESS_THRESHOLD = 0.18
MAX_RECALL_GAP = 0.05
SEED = 42
SPLIT_RATIOS = (0.70, 0.15, 0.15)
FOLDS = 5
GRID_SIZE = 100

# Stored score columns of the scored table, by calibration method.
METHOD_COLUMNS = {
    "uncal": "prob_uncal",
    "sigmoid": "prob_sigmoid",
    "isotonic": "prob_isotonic",
    "selected": "prob_selected",
}
SCOPES = {"oof": ["train", "val"], "test": ["test"]}

# Retention action per risk tier.
TIER_ACTIONS = {"High": "voucher_or_upgrade", "Medium": "engagement_or_survey", "Low": "cross_sell"}
TIERS = ["High", "Medium", "Low"]
