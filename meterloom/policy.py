"""Billing policies: billable events, pricing, windowing and allowed lateness."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.errors import InvalidOption
from meterloom.functions import epoch

# Billable workflow steps. Each is charged once when it starts and once when it ends.
STEPS = (
    "Stratigraphy",
    "WellTrajectoryUpdate",
    "ReservoirPropertyDistribution",
    "FinalizeMud",
    "ProductionHistory",
    "Structure",
)
STARTED, ENDED = "Started", "Ended"
BILLABLE_NAMES = (
    *(step + suffix for step in STEPS for suffix in (STARTED, ENDED)),
    "WorkflowUpgrade",
)


@dataclass(frozen=True)
class FixedWindows:
    """Epoch-aligned tumbling windows with an inclusive start and an exclusive end."""

    length: timedelta

    def __post_init__(self) -> None:
        if epoch.to_millis(self.length) < 1:
            raise InvalidOption(
                f"a window lasts at least a millisecond, not {self.length}"
            )

    def __str__(self) -> str:
        return f"windows of {self.length}"

    def start(self, timestamp_ms: Column) -> Column:
        """Return the start of the window containing the timestamp."""
        return epoch.floor_to(timestamp_ms, epoch.to_millis(self.length))

    def end(self, timestamp_ms: Column) -> Column:
        """Return the end of the window containing the timestamp."""
        return self.start(timestamp_ms) + epoch.to_millis(self.length)


@dataclass(frozen=True)
class CalendarMonths:
    """One window per UTC calendar month."""

    def __str__(self) -> str:
        return "calendar months"

    def start(self, timestamp_ms: Column) -> Column:
        """Return the start of the month containing the timestamp."""
        return epoch.day_start_ms(epoch.utc_month(timestamp_ms))

    def end(self, timestamp_ms: Column) -> Column:
        """Return the start of the following month."""
        return epoch.day_start_ms(F.add_months(epoch.utc_month(timestamp_ms), 1))


@dataclass(frozen=True)
class BillingPolicy:
    """Billing rules shared by batch and streaming jobs.

    Attributes:
        billable_names: event names that are charged, matched exactly; ``None`` charges every event.
        unit_cost: the flat price per event, also the fallback when there is no negotiated price.
        prices: the path to a Parquet table of negotiated prices, reloaded whenever records are rated.
        windows: the event-time windowing strategy.
        lateness: how long a streaming window accepts late events after it ends.
        firing_delay: how long a stream waits after an unreported event before it emits a total.
    """

    billable_names: tuple[str, ...] | None = BILLABLE_NAMES
    unit_cost: float = 1050.0
    prices: str | None = None
    windows: FixedWindows | CalendarMonths = FixedWindows(timedelta(minutes=10))
    lateness: timedelta = timedelta(minutes=10)
    firing_delay: timedelta = timedelta(minutes=2)

    def __post_init__(self) -> None:
        if self.lateness < timedelta(0):
            raise InvalidOption(f"lateness cannot be negative: {self.lateness}")
        if epoch.to_millis(self.firing_delay) < 1:
            raise InvalidOption(
                f"the firing delay is at least a millisecond, not {self.firing_delay}"
            )

    def is_billable(self) -> Column:
        """Return whether the row's ``event_name`` is billable."""
        if self.billable_names is None:
            return F.lit(True)
        return F.col("event_name").isin(list(self.billable_names))

    def cost(self, event_count: Column) -> Column:
        """Return the flat-rate cost of an event count, using one multiplication to avoid cumulative rounding error."""
        return event_count * float(self.unit_cost)

    def deadline(self, timestamp_ms: Column) -> Column:
        """Return the earliest message time that is too late for the window containing the timestamp."""
        return self.windows.end(timestamp_ms) + epoch.to_millis(self.lateness)


STANDARD_POLICY = BillingPolicy()
MONTHLY_POLICY = BillingPolicy(windows=CalendarMonths(), lateness=timedelta(days=3))
TWO_MINUTE_POLICY = BillingPolicy(
    billable_names=None,
    windows=FixedWindows(timedelta(minutes=2)),
    lateness=timedelta(0),
)
