"""Exceptions raised when a job's input or target is invalid."""


class WarehouseError(Exception):
    """Base class for errors that jobs raise explicitly."""


class MissingInputError(WarehouseError):
    """A required directory or table does not exist."""


class SchemaError(WarehouseError):
    """A table or file is missing required columns."""


class LayoutError(WarehouseError):
    """A stored table is not partitioned or named the way the job expects."""


class ValidationError(WarehouseError):
    """Rows fail a pre-load validation rule."""
