"""Counter metrics reported by jobs, by default to the ``meterloom`` logger."""

import logging

LATE_EVENTS = "LateEvents"
PARSE_ERRORS = "ParseErrors"
UNSERIALIZABLE_EVENTS = "UnwritableEvents"

_log = logging.getLogger("meterloom")


def log_metric(name: str, value: int) -> None:
    """Log the current value of a counter."""
    _log.info("%s=%d", name, value)
