"""DuckDB SQL equivalents of the queries in :mod:`assayline.queries.runs`."""

from assayline.queries.entities_sql import SPECS, format_watermark
from assayline.queries.reconciliation_sql import BILLING_MATCH_RATES

_NOW = "TIMESTAMP '2025-07-01 06:00:00'"

_RUN_LOG_CTES = f"""
{SPECS}, sizes (name, size) AS (
    SELECT 'raw_accounts', count(*) FROM raw_accounts
    UNION ALL SELECT 'bronze_invoice_lines', count(*) FROM bronze_invoice_lines
    UNION ALL SELECT 'silver_invoice_lines', count(*) FROM silver_invoice_lines
    UNION ALL SELECT 'bronze_contacts', count(*) FROM bronze_contacts
    UNION ALL SELECT 'silver_contacts', count(*) FROM silver_contacts
), logged AS (
    SELECT specs.*, bronze.size AS bronze_count,
           CASE WHEN bronze_table IS NOT NULL AND bronze.name IS NULL THEN bronze_table
                WHEN silver.name IS NULL THEN silver_table END AS missing_table,
           if(missing_table IS NULL, silver.size, NULL) AS silver_count
    FROM specs LEFT JOIN sizes AS bronze ON bronze.name = bronze_table
               LEFT JOIN sizes AS silver ON silver.name = silver_table
    WHERE active AND dataflow_group IN ('billing', 'ledger')
)"""

NEW_LOG_ROWS = f"""
WITH {_RUN_LOG_CTES}
SELECT 'run-1' AS run_id, dataflow_group AS source, entity, 'schedule' AS trigger_type,
       target_details['bronze_table'] AS bronze_table, target_details['silver_table'] AS silver_table,
       bronze_count, silver_count, if(missing_table IS NULL, 'succeeded', 'failed') AS state,
       'table ' || missing_table || ' does not exist' AS detail
FROM logged
"""

WATERMARKS_AFTER_UPSERT = f"""
WITH {_RUN_LOG_CTES}, marks (bronze_table, cursor_column, last_value) AS (
    SELECT 'raw_accounts', 'row_version', max(row_version)::varchar FROM raw_accounts
    UNION ALL SELECT 'bronze_invoice_lines', 'line_id', max(line_id)::varchar FROM bronze_invoice_lines
    UNION ALL SELECT 'bronze_invoice_lines', 'modified_at', {format_watermark("max(modified_at)")} FROM bronze_invoice_lines
    UNION ALL SELECT 'bronze_contacts', 'modified_at', {format_watermark("max(modified_at)")} FROM bronze_contacts
), observed AS (
    SELECT dataflow_group AS source, entity, cursor_column, last_value, 'run-1' AS last_run_id, {_NOW} AS updated_at
    FROM logged JOIN marks USING (bronze_table, cursor_column) WHERE missing_table IS NULL AND last_value IS NOT NULL
)
SELECT * FROM observed UNION ALL SELECT * FROM watermarks ANTI JOIN observed USING (source, entity)
"""

RUNS_AFTER_CLOSING = f"""
SELECT * EXCLUDE (abandoned)
         REPLACE (if(abandoned, 'failed', status) AS status, if(abandoned, {_NOW}, finished_at) AS finished_at)
FROM (SELECT *, status = 'running' AND started_at < {_NOW} - INTERVAL 24 HOUR AS abandoned FROM recon_runs)
"""

CORRELATED_RUNS = """
WITH latest AS (
    SELECT * FROM ingestion_runs
    QUALIFY row_number() OVER (
        PARTITION BY run_id, source, entity
        ORDER BY started_at DESC, finished_at DESC, state, bronze_count DESC NULLS LAST
    ) = 1
), logged AS (
    SELECT run_id, count(*) AS entities, count(*) FILTER (state = 'failed') AS failed, sum(bronze_count) AS landed
    FROM latest GROUP BY run_id
), reconciled AS (
    SELECT run_id, count(DISTINCT recon_id) AS recons, first(status ORDER BY started_at DESC, status) AS recon_status
    FROM recon_runs GROUP BY run_id
)
SELECT run_id, coalesce(entities, 0) AS entity_count, coalesce(failed, 0) AS failed_entities,
       coalesce(landed, 0)::bigint AS bronze_rows, coalesce(recons, 0) AS recon_count, recon_status
FROM logged FULL JOIN reconciled USING (run_id)
"""

ENTITY_HEALTH = """
WITH attempts AS (
    SELECT source, entity, started_at, bool_and(state = 'succeeded') AS succeeded,
           max(if(succeeded, started_at, NULL)) OVER (PARTITION BY source, entity) AS last_success
    FROM ingestion_runs GROUP BY source, entity, started_at
)
SELECT dataflow_group AS source, spec.entity, count(started_at) AS attempts,
       count(*) FILTER (NOT succeeded) AS failed_attempts,
       CASE arg_max(succeeded, started_at) WHEN true THEN 'succeeded' WHEN false THEN 'failed' ELSE 'never_run' END
           AS last_state,
       max(last_success) AS last_success_at,
       count(*) FILTER (started_at > coalesce(last_success, '-infinity')) AS failure_streak
FROM dataflow_spec AS spec LEFT JOIN attempts ON attempts.source = dataflow_group AND attempts.entity = spec.entity
WHERE is_active GROUP BY dataflow_id, dataflow_group, spec.entity
"""

COUNT_CHANGES = """
WITH points AS (
    SELECT source, entity, started_at, max(bronze_count) AS bronze_count, max(silver_count) AS silver_count
    FROM ingestion_runs WHERE state = 'succeeded' AND ingestion_runs.bronze_count IS NOT NULL GROUP BY ALL
)
SELECT *, bronze_count - lag(bronze_count) OVER history AS bronze_change,
       silver_count - lag(silver_count) OVER history AS silver_change,
       silver_count / nullif(bronze_count, 0) AS kept_share,
       coalesce(bronze_change < 0 OR silver_change < 0, false) AS shrank
FROM points WINDOW history AS (PARTITION BY source, entity ORDER BY started_at)
"""

WATERMARK_VERDICTS = rf"""
WITH {SPECS}
SELECT dataflow_group AS source, specs.entity,
       try_cast(regexp_extract(last_value, '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?$') AS timestamp) AS marked_at,
       CASE WHEN last_value IS NULL THEN 'no_watermark'
            WHEN watermarks.cursor_column <> specs.cursor_column THEN 'cursor_changed'
            WHEN marked_at IS NULL THEN 'not_a_time' WHEN marked_at > {_NOW} THEN 'future'
            WHEN marked_at < {_NOW} - INTERVAL 48 HOUR THEN 'stale' ELSE 'fresh' END AS verdict
FROM specs LEFT JOIN watermarks ON watermarks.source = dataflow_group AND watermarks.entity = specs.entity
WHERE active AND specs.cursor_column IS NOT NULL
"""

RATE_TRENDS = """
WITH sources AS (
    SELECT recon_id, min(dataflow_group) AS source
    FROM recon_runs JOIN dataflow_spec ON spec_id = dataflow_id GROUP BY ALL
), rates AS (
    SELECT source, entity, created_at, unnest(['key_match_rate', 'row_match_rate', 'attr_match_rate']) AS metric,
           unnest([key_match_rate, row_match_rate, attr_match_rate]) AS value
    FROM recon_entity_result JOIN sources USING (recon_id)
), points AS (
    SELECT source, entity, metric, created_at, min(value) AS rate,
           row_number() OVER (PARTITION BY source, entity, metric ORDER BY created_at DESC) AS age
    FROM rates WHERE isfinite(value) GROUP BY source, entity, metric, created_at
)
SELECT source, entity, metric, max(created_at) AS latest_at, max(rate) FILTER (age = 1) AS latest_rate,
       count(*) - 1 AS earlier_points, max(rate) FILTER (age = 2) AS previous_rate,
       (list(rate ORDER BY rate) FILTER (age > 1))[count(*) // 2] AS baseline_rate,
       coalesce(baseline_rate - latest_rate > 0.01::double, false) AS fell
FROM points GROUP BY source, entity, metric
"""

CONTROL_ROWS_AFTER_AUDIT = f"""
WITH results AS ({BILLING_MATCH_RATES}), marks AS (
    SELECT * FROM ({WATERMARKS_AFTER_UPSERT}) WHERE source = 'billing'
    UNION ALL BY NAME SELECT * FROM watermarks WHERE source <> 'billing'
)
SELECT 'ingestion_runs' AS control_table, run_id AS run_ref, source, entity, bronze_count::varchar AS noted_value,
       NULL::double AS row_match_rate
FROM ingestion_runs
UNION ALL SELECT 'ingestion_runs', 'run-1', 'billing', entity, source_count::varchar, NULL FROM results
UNION ALL SELECT 'recon_runs', recon_id, NULL, NULL, status, NULL FROM recon_runs
UNION ALL SELECT 'recon_runs', 'run-1', NULL, NULL, 'succeeded', NULL
UNION ALL SELECT 'recon_entity_result', recon_id, NULL, entity, source_count::varchar, row_match_rate
          FROM recon_entity_result
UNION ALL SELECT 'recon_entity_result', 'run-1', NULL, entity, source_count::varchar, row_match_rate FROM results
UNION ALL SELECT 'watermarks', last_run_id, source, entity, last_value, NULL FROM marks
"""
