"""DuckDB SQL equivalents of the queries in :mod:`assayline.queries.streams`."""

from assayline.queries.entities_sql import LINE_PAIRS, USAGE, format_watermark

LANDED_LINES = "SELECT line_id, invoice_id, account_id, amount, modified_at FROM bronze_invoice_lines"

QUALITY_PER_DAY = """
SELECT landed_at::date AS landed_on, count(*) AS rows_in, count(*) - count(line_id) AS missing_key,
       count(*) FILTER ((qty > 0) IS NOT TRUE) AS bad_quantity,
       count(*) FILTER ((amount >= 0) IS NOT TRUE) AS bad_amount, count(line_id) FILTER (qty > 0) AS rows_kept
FROM bronze_invoice_lines GROUP BY ALL
"""

HIGH_WATER_MARKS = f"""
FROM (
    SELECT 'invoice_line' AS entity, 'modified_at' AS cursor_column, {format_watermark("max(modified_at)")} AS last_value,
           count(*) AS rows_seen
    FROM bronze_invoice_lines
    UNION ALL SELECT 'contact', 'modified_at', {format_watermark("max(modified_at)")}, count(*) FROM bronze_contacts
    UNION ALL SELECT 'account', 'row_version', max(row_version)::varchar, count(*) FROM raw_accounts
) WHERE last_value IS NOT NULL
"""

COUNTS_PER_LANDING_DAY = f"""
WITH {LINE_PAIRS}, counted AS (
    SELECT landed_at, (line_id IN (SELECT line_key FROM silver_invoice_lines)) IS NOT TRUE AS unmatched, NULL AS differs
    FROM bronze_invoice_lines
    UNION ALL
    SELECT landed_at, NULL, differs FROM line_pairs
)
SELECT landed_at::date AS landed_on, count(unmatched) AS source_count, count(*) FILTER (unmatched) AS unmatched_rows,
       count(differs) AS pairs, count(*) FILTER (differs) AS differing_pairs
FROM counted GROUP BY ALL
"""

FILE_DRIFT_EVENTS = f"""
WITH {USAGE}, files AS (
    SELECT file_path, count(*) AS file_records FROM usage_lines WHERE record IS NOT NULL GROUP BY file_path
), present AS (
    SELECT file_path, column_name, count(*) AS lines
    FROM (SELECT file_path, unnest(list_distinct(json_keys(record))) AS column_name FROM usage_lines) GROUP BY ALL
), expected AS (
    SELECT file_path, unnest(['usage_id', 'account_id', 'meter', 'units', 'occurred_at']) AS column_name FROM files
)
SELECT file_path, column_name, if(lines IS NULL, 'missing', 'added') AS kind, coalesce(lines, 0) AS lines_with_column,
       file_records
FROM expected FULL JOIN present USING (file_path, column_name) JOIN files USING (file_path)
WHERE lines IS NULL OR expected.column_name IS NULL
"""
