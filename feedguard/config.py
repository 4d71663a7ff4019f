"""Fixed code lists and rule codes of the validation gate."""

from __future__ import annotations

# Statuses accepted by the gate.
VALID_STATUSES = ("COMPLETED", "PENDING", "FAILED", "REVERSED")
# Channels accepted by the gate.
VALID_CHANNELS = ("ATM", "ONLINE", "BRANCH", "MOBILE", "POS")
# Statuses the staging assertion accepts: the gate's four plus UNKNOWN_STATUS.
STAGING_STATUSES = ("COMPLETED", "PENDING", "FAILED", "REVERSED", "UNKNOWN_STATUS")
# Channels the staging assertion accepts.
STAGING_CHANNELS = VALID_CHANNELS

# Rule codes of the gate, in the order they are appended to a reject reason.
MISSING_ACCOUNT_ID = "MISSING_ACCOUNT_ID"
MISSING_TIMESTAMP = "MISSING_TIMESTAMP"
DUPLICATE_TRANSACTION_ID = "DUPLICATE_TRANSACTION_ID"
INVALID_STATUS = "INVALID_STATUS"
INVALID_CHANNEL = "INVALID_CHANNEL"
NEGATIVE_DEPOSIT_AMOUNT = "NEGATIVE_DEPOSIT_AMOUNT"
INVALID_TIMESTAMP = "INVALID_TIMESTAMP"

RULE_CODES = (
    MISSING_ACCOUNT_ID,
    MISSING_TIMESTAMP,
    DUPLICATE_TRANSACTION_ID,
    INVALID_STATUS,
    INVALID_CHANNEL,
    NEGATIVE_DEPOSIT_AMOUNT,
    INVALID_TIMESTAMP,
)

# The eight source columns of a feed line, in file order.
SOURCE_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_type",
    "channel",
    "amount",
    "currency",
    "status",
    "transaction_timestamp",
)

# The thirteen columns of the clean transaction table.
CLEAN_COLUMNS = SOURCE_COLUMNS + (
    "transaction_date",
    "transaction_hour",
    "day_of_week",
    "is_weekend",
    "is_high_value",
)
