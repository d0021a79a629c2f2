"""Usage metering and billing on Apache Spark."""

from meterloom.policy import BillingPolicy, CalendarMonths, FixedWindows
from meterloom.sinks.outputs import Outputs

__all__ = ["BillingPolicy", "CalendarMonths", "FixedWindows", "Outputs"]
