"""Queries that detect silent data quality issues in bronze ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayline.operators import arrivals
from assayline.queries.entities import FEED_SCHEMAS, USAGE_FEED, read_table

LOOKBACK_HOURS = [1, 6, 24, 7 * 24, 30 * 24, 60 * 24]


def resent_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed files that were resent under a new name, causing their records to be ingested twice."""
    return arrivals.find_duplicate_files(read_table(spark, data_dir, "feed_lines"))


def feed_value_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usage feed values ingested as null, by arrival date, column and cause."""
    feed_lines_df = read_table(spark, data_dir, "feed_lines").filter(
        F.col("folder") == USAGE_FEED
    )
    arrived_on = F.to_date("arrived_at").alias("arrived_on")
    return arrivals.count_null_causes(
        feed_lines_df, StructType.fromDDL(FEED_SCHEMAS[USAGE_FEED]), [arrived_on]
    )


def late_arrival_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving invoice lines each watermark lookback could miss, to choose the shortest safe one."""
    invoice_lines_df = read_table(spark, data_dir, "bronze_invoice_lines")
    return arrivals.count_late_rows(
        invoice_lines_df, "modified_at", "landed_at", LOOKBACK_HOURS
    )
