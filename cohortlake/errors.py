"""Exceptions raised by jobs. The run ledger records their class names, never their messages."""


class WarehouseError(Exception):
    """Base class for errors raised by this package."""


class ConfigurationError(WarehouseError):
    """A setting is missing or invalid."""


class UnknownJob(WarehouseError):
    """No job has the requested name."""


class EmptySource(WarehouseError):
    """A source that must not be empty contains no records."""


class MissingPresentCode(WarehouseError):
    """No valid mark has the present code, so every attendance metric would be zero."""


class IncompleteListing(WarehouseError):
    """Some API listings are incomplete; rows from the complete listings were written."""


class RefusedFile(WarehouseError):
    """Some uploaded files were rejected; the others were loaded."""


class ConcurrentWrite(WarehouseError):
    """Another job modified the table after this job read it; this write was not committed."""


class EventLogUnavailable(WarehouseError):
    """The event log did not accept a write."""
