"""Exceptions raised by assayline jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager


class AssaylineError(Exception):
    """Base class for all assayline errors."""


class SpecError(AssaylineError):
    """A spec, or a source's set of specs, is invalid and cannot be run."""


class BlockedSourceError(SpecError):
    """One of the source's active specs requires a newer engine version."""


class MissingTableError(AssaylineError):
    """A required input table does not exist."""


class ForeignTableError(AssaylineError):
    """A job attempted to write to an externally created table."""


class FeedError(AssaylineError):
    """A file feed cannot be loaded into a table."""


class DriftError(AssaylineError):
    """A source with the ``fail`` drift policy is missing a column selected by its contract."""


class ExpectationError(AssaylineError):
    """Rows violate ``fail`` expectations; ``violations`` maps each rule name to its failing row count."""

    def __init__(self, entity: str, violations: Mapping[str, int]):
        self.entity = entity
        self.violations = dict(violations)
        summary = ", ".join(
            f"{rule} ({row_count} rows)" for rule, row_count in self.violations.items()
        )
        super().__init__(f"refresh of {entity} aborted by fail rules: {summary}")


@contextmanager
def spec_error_context(dataflow_id: str) -> Iterator[None]:
    """Prefix the message of any ``SpecError`` raised in this context with ``dataflow_id``."""
    try:
        yield
    except SpecError as error:
        if str(error).startswith(f"{dataflow_id}: "):
            raise
        raise SpecError(f"{dataflow_id}: {error}") from error
