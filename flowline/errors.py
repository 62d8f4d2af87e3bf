"""Exceptions for data problems, as opposed to cluster failures or bugs."""

from __future__ import annotations


class DataError(Exception):
    """Base class for non-retryable errors that would recur on the same input."""


class EmptyInputError(DataError):
    """Raised when a job that requires rows receives empty input."""


class ValidationError(DataError):
    """Raised when a batch violates a data quality rule."""

    def __init__(self, subject: str, rule_name: str, failed_rows: int) -> None:
        super().__init__(f"{subject}: {failed_rows} row(s) break rule {rule_name}")
        self.subject = subject
        self.rule_name = rule_name
        self.failed_rows = failed_rows
