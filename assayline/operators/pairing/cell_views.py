"""Unpivot columns of different types into rows with a common schema, so one aggregation covers all columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.expressions import any_of
from assayline.operators.pairing.sides import Side, Sides
from assayline.operators.skew import salted_block_join


class CellViews:
    """Build and count views, which are structs that each hold a subset of a row's compared columns.

    Normalized values that must match exactly go into the ``exact`` field, with one array per data type.
    Each column with a tolerance has its own axis field, which is null in views that exclude the column.
    """

    def __init__(self, sides: Sides):
        self._keys = sides.keys
        exact_indices = [
            index for index, cell in enumerate(sides.cells) if cell.tolerance is None
        ]
        source_df, target_df = [
            side.rows.select([side.forms[index] for index in exact_indices])
            for side in (sides.source, sides.target)
        ]
        self._types = dict(
            zip(
                exact_indices,
                [
                    field.dataType
                    for field in source_df.union(target_df).schema.toNullable()
                ],
            )
        )
        self._axes = {
            index: f"axis{index}"
            for index in range(len(sides.cells))
            if index not in self._types
        }
        self.tolerances = {
            axis: sides.cells[index].tolerance for index, axis in self._axes.items()
        }

    def view_counts(
        self,
        side: Side,
        column_sets: Sequence[Sequence[int]],
        labels: Sequence[str] = (),
    ) -> DataFrame:
        """Count each distinct view per key and ``labels`` as ``copies``. ``view`` is the index into ``column_sets``."""
        view_exprs = [
            f"struct({view_index} AS view, {self._fields(side, column_indices)})"
            for view_index, column_indices in enumerate(column_sets)
        ]
        return self._counted(side, view_exprs, labels)

    def value_counts(self, side: Side) -> DataFrame:
        """Count each distinct value per key and column index (``cell``) as ``copies``.

        Each row holds the normalized value and its string representation, ``text``.
        """
        view_exprs = [
            f"struct({index} AS cell, {self._fields(side, [index])}, string({value}) AS text)"
            for index, value in enumerate(side.values)
        ]
        return self._counted(side, view_exprs)

    def differing_values(self, source: DataFrame, target: DataFrame) -> DataFrame:
        """Join both sides' value counts on key and ``cell``, returning mismatches as ``source`` and ``target``."""
        join_keys = [*self._keys, "cell"]
        value_struct = F.struct("exact", *self.tolerances, "text", "copies")
        tolerance_violations = [
            F.abs(F.col(f"source.{axis}") - F.col(f"target.{axis}")) > tolerance
            for axis, tolerance in self.tolerances.items()
        ]
        pairs_df = salted_block_join(
            source.select(*join_keys, value_struct.alias("source")),
            target.select(*join_keys, value_struct.alias("target")),
            join_keys,
        )
        return pairs_df.filter(
            any_of(
                [F.col("source.exact") != F.col("target.exact"), *tolerance_violations]
            )
        )

    def _fields(self, side: Side, column_indices: Sequence[int]) -> str:
        columns_by_type = [
            ", ".join(
                side.forms[index]
                for index in column_indices
                if self._types.get(index) == data_type
            )
            for data_type in dict.fromkeys(self._types.values())
        ]
        arrays_sql = ", ".join(
            f"array({columns}) AS type{type_index}"
            for type_index, columns in enumerate(columns_by_type)
        )
        axis_exprs = [
            f"{side.forms[index] if index in column_indices else 'double(NULL)'} AS {axis}"
            for index, axis in self._axes.items()
        ]
        return ", ".join([f"struct({arrays_sql or 0}) AS exact", *axis_exprs])

    def _counted(
        self, side: Side, view_exprs: Sequence[str], labels: Sequence[str] = ()
    ) -> DataFrame:
        common_type_casts = {
            side.forms[index]: F.col(side.forms[index]).cast(data_type)
            for index, data_type in self._types.items()
        }
        inline_views = F.expr(f"inline(array({', '.join(view_exprs)}))")
        unpivoted_df = side.rows.withColumns(common_type_casts).select(
            *self._keys, *labels, inline_views
        )
        return unpivoted_df.groupBy(unpivoted_df.columns).agg(
            F.count("*").alias("copies")
        )
