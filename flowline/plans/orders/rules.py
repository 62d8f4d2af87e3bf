"""Data quality rules for orders. Failures are reported in the order the rules are listed."""

from flowline.operators.quality import Between, NotNull, Unique

# Business limits on order values.
MIN_AMOUNT = 0.01
MAX_AMOUNT = 9_999_999
MIN_CUSTOMER_ID = 1
MAX_CUSTOMER_ID = 9_999_999

# For the source table, before it is landed.
EXTRACT_SUITE = (
    NotNull("order_id"),
    Between("amount", MIN_AMOUNT, MAX_AMOUNT),
)

# For files and snapshots in the raw zone.
RAW_FILE_SUITE = (
    *EXTRACT_SUITE,
    Between("customer_id", MIN_CUSTOMER_ID, MAX_CUSTOMER_ID),
)

# For typed orders, before they are cleaned.
BATCH_SUITE = (
    NotNull("order_id"),
    Between("customer_id", MIN_CUSTOMER_ID),
    Between("amount", MIN_AMOUNT),
)

# For stored orders, which should also be complete and free of duplicates.
STORED_ORDER_SUITE = (
    *BATCH_SUITE,
    Unique("order_id"),
    NotNull("customer_id"),
    NotNull("amount"),
)
