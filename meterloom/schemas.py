"""Column sets and declared schemas of the input tables."""

EVENT_TEXT_FIELDS = (
    "id",
    "event_name",
    "workflow_name",
    "user_name",
    "subscription_id",
    "correlation_id",
)
EVENT_FIELDS = (*EVENT_TEXT_FIELDS, "timestamp_ms")

# The grain for pricing and invoicing. Combined with a cycle id, it uniquely identifies a billing record.
CHARGE_KEY = ("subscription_id", "event_name", "workflow_name")
RECORD_KEY = ("billing_cycle_id", *CHARGE_KEY)

USAGE_MESSAGES = "message_id bigint, line string, message_ms bigint"
METERED_EVENTS = (
    "id string, event_name string, workflow_name string, user_name string, "
    "subscription_id string, correlation_id string, timestamp_ms bigint"
)
BILLING_STORE = (
    "billing_cycle_id string, subscription_id string, event_name string, workflow_name string, "
    "cost double, ids string"
)
INVOICE_REVISIONS = (
    "subscription_id string, event_name string, workflow_name string, cost double, ids string, "
    "window_start string, batch_id bigint"
)
UNIT_PRICES = (
    "price_id bigint, subscription_id string, event_name string, workflow_name string, "
    "valid_from_ms bigint, unit_cost double"
)
BILLABLE_LISTS = "list_name string, event_name string"

INPUT_TABLES = {
    "usage_messages": USAGE_MESSAGES,
    "metered_events": METERED_EVENTS,
    "billing_store": BILLING_STORE,
    "invoice_revisions": INVOICE_REVISIONS,
    "unit_prices": UNIT_PRICES,
    "billable_lists": BILLABLE_LISTS,
}
