"""DuckDB reference queries for :mod:`assayline.queries.arrivals`."""

from assayline.queries.entities_sql import json_object

RESENT_FILES = """
WITH files AS (
    SELECT folder, file_path, min(arrived_at) AS arrived_at, count(*) AS line_count,
           string_agg(line_no || ':' || line_text, chr(10) ORDER BY line_no) AS content
    FROM feed_lines GROUP BY folder, file_path
)
SELECT folder, file_path, arrived_at,
       first_value(file_path) OVER (PARTITION BY folder, content ORDER BY arrived_at, file_path) AS original_path,
       line_count
FROM files QUALIFY file_path <> original_path
"""

USAGE_VALUE_LOSSES = f"""
WITH cells AS (
    SELECT arrived_at::date AS arrived_on, {json_object("line_text")} AS record,
           unnest(['usage_id', 'account_id', 'meter', 'units', 'occurred_at']) AS column_name
    FROM feed_lines WHERE folder = 'landing/usage' AND trim(line_text, ' ' || chr(9)) <> ''
), judged AS (
    SELECT *, coalesce(json_type(record, column_name), 'NULL') AS kind,
           kind IN ('BIGINT', 'UBIGINT') AND try_cast(record ->> column_name AS bigint) IS NOT NULL AS is_integer
    FROM cells
)
SELECT arrived_on, column_name, count(*) AS records, count(*) - count(record) AS malformed_records,
       count(record) FILTER (kind = 'NULL') AS absent_values,
       count(record) FILTER (kind <> 'NULL' AND NOT is_integer AND column_name NOT IN ('meter', 'occurred_at'))
           AS unfit_values
FROM judged GROUP BY arrived_on, column_name
"""

LATE_LINES_PER_LOOKBACK = """
WITH delays AS (SELECT epoch_us(landed_at) - epoch_us(modified_at) AS delay FROM bronze_invoice_lines)
SELECT lookback_hours, (SELECT count(*) FROM delays) AS row_count,
       (SELECT count(*) FROM delays WHERE delay IS NULL) AS untimed_rows, late_rows,
       coalesce(late_rows / (SELECT nullif(count(delay), 0) FROM delays), 0) AS late_share
FROM (
    SELECT lookback_hours, (SELECT count(*) FROM delays WHERE delay > lookback_hours * 3600000000) AS late_rows
    FROM unnest([1, 6, 24, 168, 720, 1440]) AS lookbacks (lookback_hours)
)
"""
