"""Ingestion queries that select nested fields or change a feed's selected columns between runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.key_reports import count_rows_per_side
from assayline.operators.skew import union_by_name
from assayline.plans.ingest import ingest_entity
from assayline.queries.entities import FEED_SCHEMAS, USAGE_FEED
from assayline.runtime import parallel_map, new_scratch_path
from assayline.sources.feed_archive import split_by_arrival_time, restore_records
from assayline.sources.feeds import LandingZone
from assayline.sources.warehouse import Warehouse
from assayline.spec import DROP, SNAPSHOT, STREAM, ColumnRule, EntitySpec, Expectation

SITE_SELECTED_AT = datetime(2025, 6, 1)
SITE_BACKFILLED_AT = datetime(2025, 6, 15)

FLAT_CONTACT = EntitySpec(
    "crm.flat_contact",
    "flat_contact",
    select_columns=[
        "contact_id",
        "address.city",
        "address.postal_code",
        "address.country",
        "custom_fields.cf_001",
    ],
    columns=[
        ColumnRule("contact_id", "contact_key"),
        ColumnRule("city", "city"),
        ColumnRule("postal_code", "postal_code"),
        ColumnRule("country", "country_code", "upper(src.country)"),
        ColumnRule("cf_001", "segment"),
    ],
    expectations=[Expectation("has_key", "contact_key IS NOT NULL", DROP)],
)


def ingest_nested_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the contacts' address fields and one custom field, using both snapshot and streaming ingestion."""
    warehouse = Warehouse.scratch(spark, data_dir)
    details = {
        SNAPSHOT: {"raw_table": "bronze_contacts"},
        STREAM: {
            "path": warehouse.inputs.stream_path("bronze_contacts"),
            "file_format": "parquet",
        },
    }

    def ingest_contacts(landing: str) -> DataFrame:
        tables = {
            "bronze_table": f"bronze_{landing}_contact",
            "silver_table": f"silver_{landing}_contact",
        }
        spec = replace(
            FLAT_CONTACT, landing=landing, source_details=details[landing], **tables
        )
        ingest_entity(warehouse, spec)
        return warehouse.read(spec.silver_table).select(
            F.lit(landing).alias("landing"), "*"
        )

    return union_by_name(*parallel_map(spark, ingest_contacts, details))


def ingest_feed_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ``site`` column to the usage feed and backfill it; count bronze and silver rows per site after each run.

    The second run selects it for new files only, the third is a full refresh, and the fourth resumes incrementally.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    zone = LandingZone(
        new_scratch_path(spark, "landing"),
        {USAGE_FEED: f"{FEED_SCHEMAS[USAGE_FEED]}, site string"},
    )
    lines = warehouse.read("feed_lines").filter(F.col("folder") == USAGE_FEED)
    lines_by_run = dict(
        zip(
            (1, 2, 4),
            split_by_arrival_time(lines, [SITE_SELECTED_AT, SITE_BACKFILLED_AT]),
        )
    )

    counts = []
    for run_no in (1, 2, 3, 4):
        if run_no in lines_by_run:
            restore_records(lines_by_run[run_no], f"{zone.root}/{USAGE_FEED}")
        spec = _usage_spec("usage_id", "units", *(["site"] if run_no > 1 else []))
        ingest_entity(warehouse, spec, zone=zone, full_refresh=run_no == 3)
        site = (F.col("site") if run_no > 1 else F.lit(None).cast("string")).alias(
            "site"
        )
        site_counts = count_rows_per_side(
            *(warehouse.read(table).select(site) for table in spec.written_tables),
            ["site"],
        )
        counts.append(
            site_counts.select(F.lit(run_no), "*").toDF(
                "run_no", "site", "bronze_count", "silver_count"
            )
        )
    return union_by_name(*counts)


def _usage_spec(*columns: str) -> EntitySpec:
    return EntitySpec(
        "crm.usage",
        "usage",
        "bronze_usage",
        "silver_usage",
        landing=STREAM,
        source_details={"path": USAGE_FEED},
        select_columns=columns,
        columns=[ColumnRule(name, name) for name in columns],
        expectations=[Expectation("has_key", "usage_id IS NOT NULL", DROP)],
    )
