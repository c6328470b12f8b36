"""Default parameters of the fraud engine.

These values fix the meaning of the features and decisions; every function
takes them as keyword arguments so a team can change them per run.
"""

# 2024-01-01 00:00:00 UTC, the instant that ledger hour ``step`` counts from.
EPOCH_SECONDS = 1704067200

# Amount at or above which a transaction counts as high.
HIGH_AMOUNT_THRESHOLD = 350000.0

# Trailing windows of the velocity features, in minutes.
SENDER_WINDOW_MINUTES = 10080
RECIPIENT_WINDOW_MINUTES = 1440

# Number of previous transactions in the sequence features.
SEQUENCE_LENGTH = 5

# Share of rows, by time, that form the test split.
TEST_FRACTION = 0.2

# Labels mature 3 to 14 days after the transaction.
LABEL_DELAY_MIN_DAYS = 3.0
LABEL_DELAY_MAX_DAYS = 14.0

# Cost of blocking a genuine transaction, and the review band as a share of
# the block cutoff.
FALSE_POSITIVE_COST = 10.0
REVIEW_BAND = 0.5

# PSI status bounds and the number of quantile bins of a drift baseline.
PSI_MODERATE = 0.1
PSI_ALERT = 0.25
PSI_BINS = 10
PSI_FLOOR = 1e-6

# Columns whose drift is monitored.
MONITORED_COLUMNS = (
    "amount",
    "sender_txn_count_recent",
    "recipient_txn_count_recent",
    "fraud_probability",
)

# Largest ROC-AUC loss against production at which a retrained model is kept.
MAX_AUC_LOSS = 0.01

# Explanations returned per scored row.
TOP_FEATURES = 3

# What-if factor for the amount stress test.
STRESS_FACTOR = 8.0

# Model inputs of the tree scorer, in model-input order.
MODEL_FEATURES = (
    "amount",
    "is_high_amount",
    "sender_txn_count_recent",
    "recipient_txn_count_recent",
    "is_transfer",
    "is_cash_out",
)

# The four values of one step of a sender's history.
STEP_FIELDS = ("log_amount", "is_high_amount", "is_transfer", "is_cash_out")

# Sequence model settings: hidden size, epochs, batch size and Adam rate.
GRU_HIDDEN = 16
GRU_EPOCHS = 3
GRU_BATCH = 8192
GRU_LEARNING_RATE = 0.001

# Trees of the boosted model used by the jobs.
GBT_TREES = 20
GBT_DEPTH = 5

# Decisions, in order of severity.
DECISIONS = ("allow", "review", "block")

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
