"""DuckDB SQL equivalents of the queries in :mod:`assayline.queries.selections`."""

from assayline.queries.entities_sql import USAGE

FLAT_CONTACTS = """
SELECT unnest(['snapshot', 'stream']) AS landing, contact_id AS contact_key, address.city, address.postal_code,
       upper(replace(address.country, 'ß', 'ss')) AS country_code, custom_fields['cf_001'] AS segment
FROM bronze_contacts WHERE contact_id IS NOT NULL
"""

ROWS_PER_RUN_AND_SITE = f"""
WITH {USAGE}, files AS (
    SELECT file_path, CASE WHEN min(arrived_at) < TIMESTAMP '2025-06-01' THEN 1
                           WHEN min(arrived_at) < TIMESTAMP '2025-06-15' THEN 2 ELSE 4 END AS first_run
    FROM feed_lines WHERE folder = 'landing/usage' GROUP BY file_path
)
SELECT run_no, CASE WHEN first_run > 1 OR run_no > 2 THEN record ->> 'site' END AS site, count(*) AS bronze_count,
       count(try_cast(record ->> 'usage_id' AS bigint))
           FILTER (json_type(record, 'usage_id') IN ('BIGINT', 'UBIGINT')) AS silver_count
FROM usage_lines JOIN files USING (file_path) JOIN (VALUES (1), (2), (3), (4)) AS runs (run_no) ON run_no >= first_run
GROUP BY ALL
"""
