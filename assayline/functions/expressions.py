"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The product of two row counts overflows bigint once a join key has a few billion rows on each side.
PAIR_COUNT_TYPE = "decimal(38,0)"


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def col_by_name(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.col(quote_identifier(name))


def make_unique_names(
    candidates: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Append ``_`` to each name until it is non-empty and unique. Matching is case-insensitive, as in table schemas."""
    names, used = [], {name.lower() for name in taken}
    for name in candidates:
        while not name or name.lower() in used:
            name += "_"
        used.add(name.lower())
        names.append(name)
    return names


def parenthesize(sql: str) -> str:
    """Wrap a spec's SQL in parentheses for embedding. The newline terminates any trailing SQL comment."""
    return f"({sql}\n)"


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def null_to_empty_array(column: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(column, F.array())


def empty_to_null(column: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(column != "", column)


def names_where(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions]).cast(
            "array<string>"
        )
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if the denominator is 0."""
    return F.coalesce(
        F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0)
    )


def pair_count(left_count: Column, right_count: Column) -> Column:
    """Return the exact number of row pairs in the Cartesian product of two sets of rows."""
    return left_count.cast(PAIR_COUNT_TYPE) * right_count


def as_bigint(count: Column | str) -> Column:
    """Cast an exact count to bigint, failing the job on overflow rather than reporting a wrong value."""
    count_col = F.col(count) if isinstance(count, str) else count
    message = F.format_string(
        "a count of %s pairs exceeds bigint; pair on a finer key",
        count_col.cast("string"),
    )
    return F.when(count_col > 2**63 - 1, F.raise_error(message)).otherwise(
        count_col.cast("bigint")
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
