"""Exceptions for errors a user can fix, as opposed to library bugs or cluster failures."""


class TallybridgeError(Exception):
    """Base class for errors that deliberately abort a job before it publishes anything."""


class SettingError(TallybridgeError):
    """A parameter or a session setting is missing, unknown or out of range."""


class SchemaMismatchError(TallybridgeError):
    """A declared column is missing from a table or has the wrong type."""


class KeyViolationError(TallybridgeError):
    """A table about to be published violates a key constraint."""


class ReconciliationError(TallybridgeError):
    """A reconciliation check found figures that do not match."""


class SqlStatementError(TallybridgeError):
    """A SQL statement fails to parse or references an unknown table, column or parameter."""
