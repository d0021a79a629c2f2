"""Rating of billing records at the flat price or at contract prices.

Entries with a null price are incomplete and ignored; zero is a valid price. For each key, the entry
with the latest effective time is used, and ties go to the most recently added entry.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterloom.functions import epoch
from meterloom.operators.joins import salted_join, size_aware_join
from meterloom.operators.skew import SkewProfile
from meterloom.policy import STANDARD_POLICY, BillingPolicy
from meterloom.schemas import CHARGE_KEY, UNIT_PRICES


def rate(records: DataFrame, unit_cost: Column | float) -> DataFrame:
    """Set ``unit_cost`` from a number or column expression and multiply it by ``event_count`` to get ``cost``."""
    priced = records.withColumn("unit_cost", F.lit(unit_cost).cast("double"))
    return priced.withColumn("cost", F.col("unit_cost") * F.col("event_count"))


def rate_by_policy(
    records: DataFrame, policy: BillingPolicy, most_keys: bool = False
) -> DataFrame:
    """Rate records at the policy's contract prices as of ``window_start_ms``, falling back to its flat price.

    Pre-filtering prices to the records' keys takes two extra passes over the records. Set ``most_keys``
    to skip it when they cover most keys of the price table.
    """
    if policy.prices is None:
        return rate(records, policy.unit_cost)
    # Run the as-of join on one narrow row per window to avoid sorting the id lists that records may carry.
    # Joining back on the records' full grouping key avoids reshuffling those lists.
    join_keys = [
        name
        for name in ("window_start_ms", "month", *CHARGE_KEY)
        if name in records.columns
    ]
    windows = records.groupBy(*join_keys).agg(F.count("*").alias("event_count"))
    prices = (
        _read_contract_prices(records.sparkSession, policy)
        if most_keys
        else get_matching_prices(windows, policy)
    )
    unit_costs = rate_at_window_start(windows, prices, policy).select(
        *join_keys, "unit_cost"
    )
    return rate(records.join(unit_costs, join_keys), F.col("unit_cost"))


def get_matching_prices(records: DataFrame, policy: BillingPolicy) -> DataFrame:
    """Return the policy's price entries for the records' keys, so that rating a batch shuffles only those entries."""
    prices = _read_contract_prices(records.sparkSession, policy)
    return size_aware_join(
        prices, records.select(*CHARGE_KEY).distinct(), CHARGE_KEY, "left_semi"
    )


def rate_at_latest_price(
    records: DataFrame,
    prices: DataFrame,
    policy: BillingPolicy = STANDARD_POLICY,
    skew_profile: SkewProfile = SkewProfile(CHARGE_KEY),
) -> DataFrame:
    """Rate each record at the latest price for its key, even if that price is not yet in effect."""
    latest_prices = (
        _drop_null_prices(prices)
        .groupBy(*CHARGE_KEY)
        .agg(_latest_price().alias("agreed_price"))
    )
    return _rate_at_contract_price(
        salted_join(records, latest_prices, skew_profile, "left"), policy
    )


def rate_at_window_start(
    records: DataFrame, prices: DataFrame, policy: BillingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Rate each record at the price that was in effect at its ``window_start_ms``.

    This as-of join avoids building every record-price pair: prices are reduced to one per key and first
    effective window, unioned with the records and forward-filled. Each key therefore has at most two rows
    per window, regardless of how many events and price entries it has.
    """
    effective_from_ms = F.greatest("valid_from_ms", F.lit(epoch.MIN_EPOCH_MS))
    price_changes = (
        _drop_null_prices(prices)
        .filter(F.col("valid_from_ms") <= epoch.MAX_EPOCH_MS)
        .groupBy(
            *CHARGE_KEY,
            policy.windows.end(effective_from_ms - 1).alias("window_start_ms")
        )
        .agg(_latest_price().alias("agreed_price"))
    )
    is_record = F.col("event_count").isNotNull()
    running_window = (
        Window.partitionBy(*CHARGE_KEY)
        .orderBy("window_start_ms", is_record)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = records.unionByName(price_changes, allowMissingColumns=True)
    forward_filled = timeline.withColumn(
        "agreed_price", F.last("agreed_price", ignorenulls=True).over(running_window)
    )
    return _rate_at_contract_price(forward_filled.filter(is_record), policy)


def _read_contract_prices(spark: SparkSession, policy: BillingPolicy) -> DataFrame:
    return spark.read.schema(UNIT_PRICES).parquet(policy.prices)


def _drop_null_prices(prices: DataFrame) -> DataFrame:
    return prices.filter(F.col("unit_cost").isNotNull())


def _latest_price() -> Column:
    return F.max_by("unit_cost", F.struct("valid_from_ms", "price_id"))


def _rate_at_contract_price(records: DataFrame, policy: BillingPolicy) -> DataFrame:
    return rate(records, F.coalesce("agreed_price", F.lit(policy.unit_cost))).drop(
        "agreed_price"
    )
