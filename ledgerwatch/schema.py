"""Column names shared by every stage of the pipeline."""

# Columns a transaction table must carry, after header normalisation.
REQUIRED_COLUMNS = [
    "transactionid",
    "accountid",
    "transactiondate",
    "transactionamount",
    "transactiontype",
    "location",
    "transactionduration",
    "loginattempts",
    "accountbalance",
]

# Rows lacking any of these are dropped during cleaning.
CORE_COLUMNS = ["transactiondate", "transactionamount", "accountid"]

# Numeric text columns parsed during cleaning; the last three are median-filled.
NUMERIC_COLUMNS = ["transactionamount", "accountbalance", "transactionduration", "loginattempts"]
FILLED_COLUMNS = ["transactionduration", "loginattempts", "accountbalance"]

# Raw feed columns in table order.
FEED_COLUMNS = [
    "transactionid",
    "accountid",
    "transactionamount",
    "transactiondate",
    "transactiontype",
    "location",
    "deviceid",
    "ip_address",
    "merchantid",
    "channel",
    "customerage",
    "customeroccupation",
    "transactionduration",
    "loginattempts",
    "accountbalance",
    "previoustransactiondate",
    "src_file",
    "ingest_seq",
    "arrived_at",
]

# Delivery bookkeeping columns; everything else in the feed is a business field.
DELIVERY_COLUMNS = ["src_file", "ingest_seq", "arrived_at"]
BUSINESS_COLUMNS = [c for c in FEED_COLUMNS if c not in DELIVERY_COLUMNS]

CALENDAR_COLUMNS = ["hour", "day_of_week", "day_name", "month", "is_weekend", "is_night"]
ACCOUNT_COLUMNS = ["acct_mean", "acct_std", "amount_zscore"]

# The cleaned stage: raw columns typed, then calendar and account columns.
CLEANED_COLUMNS = FEED_COLUMNS + CALENDAR_COLUMNS + ACCOUNT_COLUMNS

# The fourteen model features, in model order.
FEATURE_COLUMNS = [
    "transactionamount",
    "transactionduration",
    "loginattempts",
    "accountbalance",
    "hour",
    "day_of_week",
    "is_weekend",
    "is_night",
    "amount_zscore",
    "amount_to_mean_ratio",
    "rolling_tx_count_7d",
    "rolling_spend_7d",
    "is_debit",
    "location_freq",
]

# Features derived after cleaning.
DERIVED_FEATURE_COLUMNS = [
    "amount_to_mean_ratio",
    "rolling_tx_count_7d",
    "rolling_spend_7d",
    "is_debit",
    "location_freq",
]

DETECTION_COLUMNS = ["if_score", "if_flag", "zscore_flag", "combined_flag", "risk_level"]
RESULT_COLUMNS = CLEANED_COLUMNS + DERIVED_FEATURE_COLUMNS + DETECTION_COLUMNS

RISK_LEVELS = ["High", "Medium", "Normal"]
REVIEW_LEVELS = ["High", "Medium"]

# Detection defaults.
DEFAULT_CONTAMINATION = 0.05
DEFAULT_ZSCORE_THRESHOLD = 3.0
DEFAULT_TREES = 100
DEFAULT_SEED = 42
DEFAULT_MAX_SAMPLES = 256
VELOCITY_WINDOW_DAYS = 7
