"""Errors raised when data violates a constraint or a write cannot be committed."""

from __future__ import annotations

from pyspark.sql import DataFrame


class ConstraintViolation(Exception):
    """The entire statement was rejected because at least one row violates a constraint."""


class DeleteBlocked(ConstraintViolation):
    """A delete was rejected. ``blockers`` maps each child table to the rows that still reference the parent."""

    def __init__(self, table: str, blockers: dict[str, DataFrame]):
        super().__init__(f"rows of {table} are still used by {', '.join(blockers)}")
        self.blockers = blockers


class NoSuchTable(KeyError):
    """The requested table does not exist in the namespace."""

    def __str__(self) -> str:
        return f"there is no table {self.args[0]!r}"


class ConcurrentCommit(Exception):
    """Another writer committed first. No changes were applied; reopen the directory and retry."""
