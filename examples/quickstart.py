"""Ingest a small JSON feed from a single dataflow spec and show the resulting tables.

Run it as ``python -m examples.quickstart <new folder>``. Rerunning in the same folder does not
ingest any records twice.
"""

import json
import sys
import uuid
from pathlib import Path

from assayline import LandingZone, Warehouse, build_session, run_workflow
from assayline.spec import SPEC_SCHEMA

ORDER_FILE = """\
{"id": 1, "status": "Paid", "total": 120.5}
{"id": 2, "status": "open", "total": -3}
{"id": 3, "total": 40}
"""

ORDER_SPEC = {
    "dataflow_id": "shop.order",
    "dataflow_group": "shop",
    "entity": "order",
    "source_format": "cloudfiles",
    "source_details": {"path": "orders", "cursor_column": "id"},
    "target_details": {"bronze_table": "bronze_order", "silver_table": "silver_order"},
    "primary_keys": json.dumps([{"source": "id", "target": "order_id"}]),
    "column_transforms": json.dumps(
        [
            {"name": "id", "target": "order_id"},
            {"name": "status", "target": "status", "transform": "lower(src.status)"},
            {"name": "total", "target": "total", "compare": {"tolerance": 0.01}},
        ]
    ),
    "data_quality_expectations": json.dumps(
        {
            "expect": {"has_status": "status IS NOT NULL"},
            "expect_or_drop": {"positive_total": "total > 0"},
        }
    ),
    "is_active": True,
    "spec_version": 1,
}


def main(base_dir: Path) -> None:
    (base_dir / "landing/orders").mkdir(parents=True, exist_ok=True)
    (base_dir / "landing/orders/day-1.json").write_text(ORDER_FILE)

    spark = build_session("quickstart", {"spark.sql.shuffle.partitions": "4"})
    warehouse = Warehouse(spark, str(base_dir / "warehouse"), "ctl")
    warehouse.replace("dataflow_spec", spark.createDataFrame([ORDER_SPEC], SPEC_SCHEMA))
    run_workflow(
        warehouse,
        "shop",
        run_id=str(uuid.uuid4()),
        zone=LandingZone(str(base_dir / "landing")),
    )

    for table in (
        "silver_order",
        "expectation_results",
        "recon_entity_result",
        "watermarks",
    ):
        print(table)
        warehouse.read(table).show()


if __name__ == "__main__":
    main(Path(sys.argv[1]))
