"""Registry of built-in jobs. Each takes a SparkSession and a directory of input tables and returns its result.

Batch jobs that write tables also accept ``outputs``, and replay jobs accept a ``runner``. Both default to
using a new scratch directory.
"""

from meterloom.plans import (
    archive,
    archive_audit,
    billing,
    estimates,
    ingestion,
    invoices,
    linking,
    predictions,
    runs,
    segments,
    spend,
    store,
    store_audit,
    what_if,
)
from meterloom.streaming import (
    archiving,
    books,
    feed,
    handover,
    invoicing,
    lateness,
    monitors,
    panes,
    service,
)
from meterloom.streaming import billing as live_billing

BATCH_JOBS = (
    ingestion.parsed_events,
    ingestion.rejected_lines,
    ingestion.quarantine_recovery,
    archive.archive_table_append,
    archive.archive_catch_up,
    archive.archive_compaction,
    archive.archive_replay_export,
    billing.billing_rebuild,
    billing.billable_event_keys,
    billing.priced_billing_records,
    store.billing_store_upsert,
    store.billing_store_merge,
    store.billing_record_lookup,
    store.store_reprice,
    store.store_monthly_totals,
    invoices.monthly_invoice_lines,
    invoices.subscription_cycle_invoices,
    invoices.invoice_latest_revisions,
    invoices.invoice_adjustments,
    invoices.late_charge_carryover,
    invoices.monthly_statements,
    invoices.paged_invoice_lines,
    store_audit.store_reconciliation,
    store_audit.store_validation,
    store_audit.unbilled_events,
    store_audit.double_billed_ids,
    store_audit.itemized_charges,
    archive_audit.conflicting_event_ids,
    archive_audit.duplicate_charge_refunds,
    archive_audit.unbilled_event_names,
    archive_audit.archive_quality_profile,
    archive_audit.metering_gaps,
    what_if.lateness_what_if,
    what_if.window_size_what_if,
    what_if.billable_list_what_if,
    what_if.billing_month_by_zone,
    spend.user_chargeback,
    spend.month_to_date_spend,
    spend.top_subscriptions,
    spend.revenue_movement,
    spend.spend_anomalies,
    runs.workflow_run_costs,
    runs.step_durations,
    runs.duration_usage,
    runs.peak_concurrent_runs,
    estimates.approx_active_users,
    estimates.approx_delay_quantiles,
    estimates.approx_hot_billing_keys,
    linking.linked_subscriptions,
    predictions.month_end_forecast,
    predictions.lapse_risk,
    segments.subscription_segments,
)

# Streaming jobs that replay the recorded topic in the input directory until it is drained.
REPLAY_JOBS = (
    service.metering_service,
    service.metering_restart,
    handover.backfill_to_live_handover,
    books.priced_invoice_run,
    books.published_billing_outputs,
    archiving.stream_event_archive,
    archiving.stream_parse_error_counter,
    live_billing.stream_billing_upsert,
    live_billing.stream_billing_merge,
    live_billing.stream_priced_billing,
    live_billing.stream_deduplicated_billing,
    invoicing.stream_two_minute_billing,
    invoicing.stream_invoice_table,
    invoicing.stream_monthly_invoices,
    invoicing.stream_month_close,
    lateness.stream_watermark_billing,
    lateness.stream_dropped_late_events,
    lateness.late_event_settlement,
    panes.stream_billing_panes,
    feed.live_billing_feed,
    monitors.stream_open_steps,
    monitors.stream_spend_alerts,
)
