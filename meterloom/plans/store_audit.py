"""Billing store audits: internal consistency checks and reconciliation against the event archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions import epoch, id_lists
from meterloom.operators.billing import (
    filter_billable_events,
    cycle_start_ms,
    with_billing_cycle,
)
from meterloom.operators.joins import salted_join
from meterloom.operators.ordered import first_per_key
from meterloom.operators.skew import detect_skew
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.schemas import CHARGE_KEY, RECORD_KEY
from meterloom.sources import datasets


def explode_ids(records: DataFrame) -> DataFrame:
    """Explode ``ids`` into one row per entry, replacing it with ``id`` and a 1-based ``item_no``."""
    other_cols = [name for name in records.columns if name != "ids"]
    exploded = records.select(
        *other_cols,
        F.posexplode(id_lists.split_ids(F.col("ids"))).alias("item_no", "id")
    )
    return exploded.withColumn("item_no", F.col("item_no") + 1)


def reconcile(
    events: DataFrame, records: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each expected or stored record with its expected cost, stored cost and ``status``.

    The statuses, in order of precedence, are missing, unexpected, ids_differ, cost_differs and match.
    Id lists are compared by occurrence count per id, so the expected lists never have to be built.
    """

    def compare_id_counts(id_rows: DataFrame) -> DataFrame:
        by_id = id_rows.groupBy(*RECORD_KEY, "id").agg(
            F.count_if(F.col("stored_cost").isNull()).alias("times_expected"),
            F.count("stored_cost").alias("times_stored"),
            F.max("stored_cost").alias("stored_cost"),
        )
        return by_id.groupBy(*RECORD_KEY).agg(
            policy.cost(F.nullif(F.sum("times_expected"), F.lit(0))).alias(
                "expected_cost"
            ),
            F.max("stored_cost").alias("stored_cost"),
            F.bool_or(F.col("times_expected") != F.col("times_stored")).alias(
                "ids_differ"
            ),
        )

    expected = with_billing_cycle(filter_billable_events(events, policy)).select(
        *RECORD_KEY, "id"
    )
    stored = explode_ids(records).select(
        *RECORD_KEY, "id", F.col("cost").alias("stored_cost")
    )
    combined = expected.unionByName(stored, allowMissingColumns=True)
    # Aggregating by id barely reduces unskewed records, so both aggregation levels share one shuffle.
    by_record = detect_skew(combined, RECORD_KEY).in_levels(combined, compare_id_counts)
    status = (
        F.when(F.col("stored_cost").isNull(), "missing")
        .when(F.col("expected_cost").isNull(), "unexpected")
        .when(F.col("ids_differ"), "ids_differ")
        .when(F.col("expected_cost") != F.col("stored_cost"), "cost_differs")
        .otherwise("match")
    )
    return by_record.select(
        *RECORD_KEY, "expected_cost", "stored_cost", status.alias("status")
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each billing store record against the charges expected from the event archive."""
    return reconcile(
        datasets.metered_events(spark, data_dir),
        datasets.billing_store(spark, data_dir),
    )


def find_rule_violations(
    records: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return one row per record and ``broken_rule``. Window alignment and month checks skip malformed cycle ids."""
    start = F.col("start_ms")
    suffix = F.substr("billing_cycle_id", F.lit(epoch.TIMESTAMP_STRING_LENGTH + 1))
    parsed = records.withColumn(
        "start_ms", F.when(suffix.rlike(r"\A[0-9]{2}-[0-9]{4}\z"), cycle_start_ms())
    )
    rules = {
        "bad_cycle_id": start.isNull(),
        "off_grid": start != policy.windows.start(start),
        "wrong_month": suffix != epoch.format_month(epoch.utc_month(start)),
        "not_billable": ~policy.is_billable(),
        "empty_key": (F.col("subscription_id") == "") | (F.col("workflow_name") == ""),
        "wrong_cost": F.col("cost") != policy.cost(id_lists.count_ids(F.col("ids"))),
    }
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return parsed.select(
        *RECORD_KEY, F.explode(violations).alias("broken_rule")
    ).dropna(subset="broken_rule")


def store_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored record against the billing rules."""
    return find_rule_violations(datasets.billing_store(spark, data_dir))


def find_unbilled_events(
    events: DataFrame, records: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return distinct billable events whose id is in none of their subscription's records, with a ``copies`` count."""
    join_key = ("subscription_id", "id")
    event_cols = (*join_key, "event_name", "workflow_name", "timestamp_ms")
    events_with_id = (
        filter_billable_events(events, policy)
        .filter(F.col("id") != "")
        .select(*event_cols)
    )
    billed = explode_ids(records).select(*join_key).distinct()
    unbilled = salted_join(
        events_with_id, billed, detect_skew(events_with_id, join_key), "left_anti"
    )
    return unbilled.groupBy(*event_cols).agg(F.count("*").alias("copies"))


def unbilled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unbilled revenue: archived billable events that are missing from the billing store."""
    return find_unbilled_events(
        datasets.metered_events(spark, data_dir),
        datasets.billing_store(spark, data_dir),
    )


def find_duplicate_charges(records: DataFrame) -> DataFrame:
    """Return non-empty ids billed more than once to a subscription, within one record or across several."""
    by_record = (
        explode_ids(records)
        .filter(F.col("id") != "")
        .groupBy(*RECORD_KEY, "id")
        .count()
    )
    by_id = by_record.groupBy("subscription_id", "id").agg(
        F.sum("count").alias("times_billed"),
        F.count("*").alias("record_count"),
        F.min("billing_cycle_id").alias("first_cycle_id"),
    )
    return by_id.filter(F.col("times_billed") > 1)


def double_billed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids that the store charges to a subscription more than once."""
    return find_duplicate_charges(datasets.billing_store(spark, data_dir))


def itemize_charges(records: DataFrame, events: DataFrame) -> DataFrame:
    """Return one charge per listed id, splitting each record's cost evenly.

    Each charge is joined to the earliest archived event with the same non-empty id, subscription, event name
    and workflow. Timestamp, user name and correlation id are null for unmatched charges.
    """
    join_key = ("id", *CHARGE_KEY)
    amount = F.col("cost") / id_lists.count_ids(F.col("ids"))
    charges = explode_ids(records.select(*RECORD_KEY, amount.alias("amount"), "ids"))
    event_cols = ("timestamp_ms", "user_name", "correlation_id")
    earliest_events = first_per_key(
        events.filter(F.col("id") != ""), join_key, *map(F.asc_nulls_last, event_cols)
    )
    return salted_join(
        charges, earliest_events, detect_skew(charges, join_key), "left"
    ).select(*RECORD_KEY, "item_no", "id", "amount", *event_cols)


def itemized_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemize stored records and link each charge to its event, user and run, for dispute resolution."""
    return itemize_charges(
        datasets.billing_store(spark, data_dir),
        datasets.metered_events(spark, data_dir),
    )
