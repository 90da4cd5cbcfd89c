"""Schema discovery: build a catalog of source fields for authoring data contracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.operators.descriptions import build_object_catalog


def discover_schemas(
    describes: DataFrame,
    output_path: str,
    connection: str | None = None,
    objects: Sequence[str] = (),
) -> DataFrame:
    """Write one JSON document per described object to the new directory ``output_path`` and read them back.

    ``connection`` and ``objects`` filter the catalog; by default it includes every described object.
    """
    if connection:
        describes = describes.filter(F.col("connection_name") == connection)
    if objects:
        describes = describes.filter(F.col("object_name").isin(list(objects)))
    catalog = build_object_catalog(describes)
    catalog.write.json(output_path, ignoreNullFields=False)
    return describes.sparkSession.read.schema(catalog.schema).json(output_path)
