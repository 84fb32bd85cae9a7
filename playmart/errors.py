"""Exceptions raised by playmart jobs."""


class PlaymartError(Exception):
    """Base error for operations that the data or warehouse state does not allow."""


class BadLineError(PlaymartError):
    """A strict load encountered a bad line and aborted without storing any data."""


class ConstraintError(PlaymartError):
    """Rows violate a table constraint."""


class LayoutError(PlaymartError):
    """The files being appended do not match the target table's layout."""


class TableExistsError(PlaymartError):
    """The table being created already exists."""


class IncompleteBatchError(PlaymartError):
    """A batch was interrupted and must be re-ingested before any other operation."""
