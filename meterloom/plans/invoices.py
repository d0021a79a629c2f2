"""Monthly invoices, statements and invoice revision tracking."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions import epoch, id_lists
from meterloom.operators.audit_lists import build_audit_lists, merge_shards
from meterloom.operators.billing import (
    WINDOW_KEY,
    filter_billable_events,
    billing_month,
    count_events,
    cycle_start_ms,
)
from meterloom.operators.joins import size_aware_join
from meterloom.operators.ordered import OrderedScan, first_per_key
from meterloom.operators.parsing import parse_valid_events
from meterloom.operators.pricing import rate, rate_by_policy
from meterloom.operators.skew import detect_skew, detect_skew_by_weight
from meterloom.policy import MONTHLY_POLICY, STANDARD_POLICY, BillingPolicy
from meterloom.schemas import CHARGE_KEY
from meterloom.session import materialize
from meterloom.sinks.layouts import INVOICE, Field, Layout, fields
from meterloom.sinks.outputs import Outputs
from meterloom.sources import datasets

LINE_KEY = ("window_start", *CHARGE_KEY)
CYCLE_KEY = ("window_start_ms", *CHARGE_KEY)

IDS_PER_PAGE = 100

INVOICE_PAGE = Layout(
    "InvoicePage", (*INVOICE.fields, Field("PageNo", "bigint", "page_no"))
)
LEDGER_ENTRY = Layout(
    "LedgerEntry",
    fields(
        "window_start string, subscription_id string, event_name string, workflow_name string, "
        "revision_no int, batch_id bigint, cost double, amount double"
    ),
)
STATEMENT = Layout(
    "Statement",
    fields(
        "billing_month string, line_level string, subscription_id string, workflow_name string, "
        "event_name string, event_count bigint, cost double"
    ),
    partition_by=("billing_month",),
)


def build_cycle_lines(
    events: DataFrame, cycle_start: Column, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Build one rated invoice line, with its id list, per billing cycle, subscription, event name and workflow.

    ``cycle_start`` is any expression that maps an event to the start of its billing cycle in epoch ms.
    """
    billable = filter_billable_events(events, policy).withColumn(
        "window_start_ms", cycle_start
    )
    return rate_by_policy(
        build_audit_lists(billable, detect_skew(billable, CYCLE_KEY)), policy
    )


def monthly_invoice_lines(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Write the calendar-month invoice table from the archive, with the full id list on each line."""
    lines = build_cycle_lines(
        datasets.metered_events(spark, data_dir),
        MONTHLY_POLICY.windows.start(F.col("timestamp_ms")),
    )
    return (outputs or Outputs.scratch(spark)).invoices().issue(lines)


def anniversary_start(timestamp_ms: Column, cycle_day: Column) -> Column:
    """Return the start of a timestamp's monthly cycle, which begins on ``cycle_day`` clamped to the month end."""

    def cycle_boundary_ms(month: Column) -> Column:
        return epoch.day_start_ms(
            F.least(F.date_add(month, cycle_day - 1), F.last_day(month))
        )

    month = epoch.utc_month(timestamp_ms)
    start = F.when(
        timestamp_ms >= cycle_boundary_ms(month), cycle_boundary_ms(month)
    ).otherwise(cycle_boundary_ms(F.add_months(month, -1)))
    return F.greatest(start, F.lit(epoch.MIN_EPOCH_MS))


def subscription_cycle_invoices(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Invoice each subscription in monthly cycles anchored to the day its first price agreement began."""
    agreements = datasets.unit_prices(spark, data_dir).filter(
        epoch.is_valid_timestamp(F.col("valid_from_ms"))
    )
    anchor_day = F.day(epoch.utc_date(F.min("valid_from_ms"))).alias("cycle_day")
    cycle_days = materialize(agreements.groupBy("subscription_id").agg(anchor_day))
    cycle_day = F.ifnull("cycle_day", F.lit(1))
    events = size_aware_join(
        datasets.metered_events(spark, data_dir),
        cycle_days,
        ["subscription_id"],
        "left",
    )
    lines = build_cycle_lines(
        events, anniversary_start(F.col("timestamp_ms"), cycle_day)
    )
    issued = (outputs or Outputs.scratch(spark)).invoices().issue(lines)
    with_cycle_day = size_aware_join(
        issued,
        cycle_days.toDF("SubscriptionId", "cycle_day"),
        ["SubscriptionId"],
        "left",
    )
    return with_cycle_day.select(*issued.columns, cycle_day.alias("cycle_day"))


def assign_monthly_windows(records: DataFrame) -> DataFrame:
    """Add each stored record's month start as ``window_start_ms``, dropping rows with an invalid cycle id or nulls."""
    return records.withColumn(
        "window_start_ms", MONTHLY_POLICY.windows.start(cycle_start_ms())
    ).dropna()


def issue_invoices_from_store(outputs: Outputs) -> DataFrame:
    """Issue one invoice line per calendar month and charge key, using the costs in the billing store."""
    ids = F.col("ids")
    id_list_columns = {
        "event_count": id_lists.count_ids(ids),
        "ids": id_lists.join_sorted(id_lists.split_ids(ids)),
    }
    records = materialize(
        assign_monthly_windows(outputs.billing_store().records()).withColumns(
            id_list_columns
        )
    )
    lines = merge_shards(
        records,
        detect_skew_by_weight(records, CYCLE_KEY, F.col("event_count")),
        F.sum("cost").alias("cost"),
    )
    return outputs.invoices().issue(lines)


def paginate_invoice_lines(
    events: DataFrame,
    ids_per_page: int = IDS_PER_PAGE,
    policy: BillingPolicy = MONTHLY_POLICY,
) -> DataFrame:
    """Split invoice lines into pages of at most ``ids_per_page`` sorted ids, with page numbers starting at 1.

    Page costs sum to the line's cost, and page id lists concatenate to its full id list. Page size is bounded,
    so this also supports lines whose id list would exceed the 2 GB limit for a single value.
    """
    billable = filter_billable_events(events, policy).select(*WINDOW_KEY, "id")
    id_counts = count_events(billable, *WINDOW_KEY, "id")
    id_positions = OrderedScan(["id"], {"last_place": F.col("event_count")}).over(
        id_counts, detect_skew(billable, WINDOW_KEY)
    )
    # Duplicates of an id occupy consecutive positions, which may span several pages.
    first_pos = F.col("last_place") - F.col("event_count") + 1
    last_pos = F.col("last_place")
    page_no = F.col("page_no")
    count_on_page = F.least(last_pos, page_no * ids_per_page) - F.greatest(
        first_pos - 1, (page_no - 1) * ids_per_page
    )
    ids = F.flatten(F.collect_list(F.array_repeat("id", count_on_page.cast("int"))))
    pages = (
        id_positions.withColumn(
            "page_no",
            F.explode(
                F.sequence(
                    F.ceil(first_pos / ids_per_page), F.ceil(last_pos / ids_per_page)
                )
            ),
        )
        .groupBy(*WINDOW_KEY, "page_no")
        .agg(
            F.sum(count_on_page).alias("event_count"),
            id_lists.join_sorted(ids).alias("ids"),
        )
    )
    return rate(pages, policy.unit_cost)


def paged_invoice_lines(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Write the calendar-month invoice lines with their id lists in pages of bounded size."""
    table = (outputs or Outputs.scratch(spark)).table(INVOICE_PAGE)
    return table.read(
        table.replace(paginate_invoice_lines(datasets.metered_events(spark, data_dir)))
    )


def build_statement_lines(
    events: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Roll up monthly costs to the event, workflow, subscription and month levels, identified by ``line_level``."""
    lines = count_events(filter_billable_events(events, policy), "month", *CHARGE_KEY)
    rollup_columns = ["month", "subscription_id", "workflow_name", "event_name"]
    level = (
        F.when(F.grouping("subscription_id") == 1, "month")
        .when(F.grouping("workflow_name") == 1, "subscription")
        .when(F.grouping("event_name") == 1, "workflow")
        .otherwise("event")
    )
    totals = lines.groupingSets(
        [rollup_columns[:depth] for depth in (4, 3, 2, 1)], *rollup_columns
    ).agg(level.alias("line_level"), F.sum("event_count").alias("event_count"))
    cost = policy.cost(F.col("event_count")).alias("cost")
    return totals.select(
        billing_month(), "line_level", *rollup_columns[1:], "event_count", cost
    )


def monthly_statements(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Write statement lines, subtotals and totals, partitioned by billing month."""
    table = (outputs or Outputs.scratch(spark)).table(STATEMENT)
    lines = build_statement_lines(datasets.metered_events(spark, data_dir))
    return table.read(table.replace(lines.hint("rebalance", "billing_month")))


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each invoice line, with its distinct revision count.

    Revisions are ordered by batch id (null is oldest), then by cost, then by ids.
    """

    def select_latest(df: DataFrame) -> DataFrame:
        # Use a ranking, since a max aggregate would copy the current maximum's id list for every other revision.
        deduplicated = df.distinct()
        latest = first_per_key(
            deduplicated,
            LINE_KEY,
            F.desc_nulls_last("batch_id"),
            F.desc("cost"),
            F.desc("ids"),
        )
        counts = deduplicated.groupBy(*LINE_KEY).agg(
            F.count("*").alias("revision_count")
        )
        return latest.join(counts, list(LINE_KEY)).select(
            *LINE_KEY, "cost", "ids", "batch_id", "revision_count"
        )

    return detect_skew(revisions, LINE_KEY).in_levels(revisions, select_latest)


def invoice_latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the latest cumulative revision of each invoice line to avoid double counting."""
    return get_latest_revisions(datasets.invoice_revisions(spark, data_dir))


def build_ledger_entries(revisions: DataFrame) -> DataFrame:
    """Build a debit or credit entry for each distinct revision that changed its line's cost."""
    # Revisions that differ only in their ids are consecutive, and only the first can change the cost.
    revision_counts = revisions.groupBy(*LINE_KEY, "batch_id", "cost").agg(
        F.count_distinct("ids").alias("revisions")
    )
    revision_scan = OrderedScan(
        order=["batch_id", "cost"],
        totals={"revisions_so_far": F.col("revisions")},
        previous={"previous_cost": F.col("cost")},
    )
    cost_history = revision_scan.over(revision_counts, detect_skew(revisions, LINE_KEY))
    return cost_history.select(
        *LINE_KEY,
        (F.col("revisions_so_far") - F.col("revisions") + 1)
        .cast("int")
        .alias("revision_no"),
        "batch_id",
        "cost",
        (F.col("cost") - F.coalesce("previous_cost", F.lit(0.0))).alias("amount"),
    ).filter(F.col("amount") != 0)


def invoice_adjustments(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Convert cumulative invoice revisions into a ledger of cost deltas that can safely be summed."""
    table = (outputs or Outputs.scratch(spark)).table(LEDGER_ENTRY)
    return table.read(
        table.replace(build_ledger_entries(datasets.invoice_revisions(spark, data_dir)))
    )


def compute_carryover_charges(
    messages: DataFrame, policy: BillingPolicy = MONTHLY_POLICY
) -> DataFrame:
    """Charge usage published after its month's grace period to the earliest month still open at publish time."""
    events = filter_billable_events(
        parse_valid_events(
            messages.filter(epoch.is_valid_timestamp(F.col("message_ms")))
        ),
        policy,
    )
    open_month = epoch.utc_month(F.col("message_ms") - epoch.to_millis(policy.lateness))
    late_events = events.withColumn("open_month", open_month).filter(
        F.col("open_month") > F.col("month")
    )
    return count_events(late_events, "subscription_id", "month", "open_month").select(
        "subscription_id",
        epoch.format_month(F.col("month")).alias("usage_month"),
        epoch.format_month(F.col("open_month")).alias("invoice_month"),
        "event_count",
        policy.cost(F.col("event_count")).alias("cost"),
    )


def late_charge_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry late-arriving usage for closed months over to the earliest open invoice."""
    return compute_carryover_charges(datasets.usage_messages(spark, data_dir))
