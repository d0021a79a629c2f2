"""Custom exceptions raised by the library."""


class InvalidOption(ValueError):
    """Raised when a job is configured with an invalid source, location, name or rule."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job writes to a table during a load. The load is not committed."""


class InputModifiedError(InvalidOption):
    """Raised when an input file changed after ingestion, since reloading it could double-bill its events."""
