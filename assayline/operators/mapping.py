"""Column projections from raw data to bronze and from bronze to silver."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from assayline.errors import SpecError
from assayline.functions.expressions import parenthesize, quote_identifier
from assayline.spec import BRONZE_ALIAS, ColumnRule


def select_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select the given columns, in order, from a batch or streaming DataFrame. An empty list selects all columns.

    A dotted name that is not a top-level column is treated as a nested struct or map path and aliased
    to its last segment.
    """
    if not column_names:
        return df
    top_level_names = {name.lower() for name in df.columns}
    paths = [
        [name] if name.lower() in top_level_names else name.split(".")
        for name in dict.fromkeys(column_names)
    ]
    if duplicates := [
        name
        for name, count in Counter(path[-1].lower() for path in paths).items()
        if count > 1
    ]:
        raise SpecError(
            f"several selected columns would be named {', '.join(duplicates)}"
        )
    try:
        return df.selectExpr(
            *[
                f"{'.'.join(map(quote_identifier, path))} AS {quote_identifier(path[-1])}"
                for path in paths
            ]
        )
    except AnalysisException as error:
        raise SpecError(
            f"a selected column is not in the source: {error.getMessage()}"
        ) from error


def map_columns(bronze: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return one column per rule: the renamed bronze column, or the result of its transform."""
    if not rules:
        raise SpecError("silver needs at least one mapped column")
    try:
        return _project(bronze, rules)
    except AnalysisException as error:
        unresolved_columns = [
            rule.target for rule in rules if not _is_resolvable(bronze, rule)
        ]
        raise SpecError(
            f"cannot compute {', '.join(unresolved_columns)}: {error.getMessage()}"
        ) from error


def _project(bronze: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    select_exprs = [
        f"{parenthesize(rule.sql)} AS {quote_identifier(rule.target)}" for rule in rules
    ]
    return bronze.alias(BRONZE_ALIAS).selectExpr(*select_exprs)


def _is_resolvable(bronze: DataFrame, rule: ColumnRule) -> bool:
    try:
        _project(bronze, [rule])
    except AnalysisException:
        return False
    return True
