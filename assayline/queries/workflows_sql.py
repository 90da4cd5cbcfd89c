"""DuckDB SQL equivalents of the queries in :mod:`assayline.queries.workflows`."""

from assayline.queries.entities_sql import (
    CRM,
    DRIFT,
    abs_diff,
    match_rate_aggregates,
    format_watermark,
)

WORKFLOW_OUTCOME = f"""
WITH {DRIFT}, {CRM}, pairs AS (
    SELECT entity,
           [bronze.cells[cell] IS DISTINCT FROM silver.cells[cell] FOR cell IN exact_cells]
           || [{abs_diff("bronze.cells[cell]", "silver.cells[cell]")} > tolerance FOR cell IN loose_cell] AS flags
    FROM crm_rows AS bronze JOIN crm_rows AS silver USING (entity, key) JOIN crm_entities USING (entity)
    WHERE silver.kept
)
SELECT entity, len(missing) AS missing_columns, len(added) AS added_columns, bronze_count, silver_count,
       {match_rate_aggregates("bronze_count")},
       CASE entity WHEN 'account' THEN (SELECT max(row_version)::varchar FROM raw_accounts)
                   WHEN 'contact' THEN (SELECT {format_watermark("max(modified_at)")} FROM bronze_contacts)
                   WHEN 'usage' THEN (SELECT max(occurred_at) FROM usage) END AS last_value
FROM crm_counts JOIN drift USING (entity) LEFT JOIN pairs USING (entity)
WHERE dataflow_group = 'crm'
GROUP BY entity, missing, added, bronze_count, silver_count
"""

GATED_SOURCES = f"""
WITH {DRIFT}, {CRM}
SELECT dataflow_group AS source, entity, policy, len(missing) AS missing_columns,
       bool_or(policy = 'fail' AND coalesce(len(missing), 0) > 0) OVER (PARTITION BY dataflow_group) AS halted,
       CASE WHEN halted THEN NULL WHEN dataflow_id = 'dealer.contact' THEN bronze_count ELSE silver_count END
           AS silver_count
FROM drift JOIN crm_counts USING (entity)
WHERE dataflow_group IN ('crm', 'dealer')
"""
