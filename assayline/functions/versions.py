"""Comparison of dotted version numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.functions.expressions import is_true, let

_INTEGER = r"(?U)^\s*([+-]?[0-9]+)\s*$"


def is_newer(version: Column, baseline: str) -> Column:
    """Check whether ``version`` is newer than ``baseline``, comparing its first three components numerically.

    A version that is null or has a non-integer component imposes no requirement and is never newer.
    """
    # Doubles preserve the ordering of components that would overflow any integer type.
    version_parts = F.transform(
        F.slice(F.split(version, r"\."), 1, 3),
        lambda part: F.regexp_extract(part, _INTEGER, 1).try_cast("double"),
    )
    baseline_parts = F.lit([float(part) for part in baseline.split(".")])
    return is_true(
        let(
            version_parts,
            lambda parts: F.forall(parts, lambda part: part.isNotNull())
            & (parts > baseline_parts),
        )
    )
