"""DuckDB SQL equivalents of the queries in :mod:`assayline.queries.landing`."""

from assayline.queries.entities_sql import PAYMENTS, USAGE

BRONZE_ACCOUNTS = (
    "SELECT row_version, account_id, account_name, country, about FROM raw_accounts"
)

BRONZE_USAGE = f"WITH {USAGE} SELECT * FROM usage"

BRONZE_PAYMENTS = f"WITH {PAYMENTS} SELECT * FROM payments"

BRONZE_CONTACTS = "SELECT * FROM bronze_contacts"

USAGE_FIELDS = f"""
WITH {USAGE}, fields AS (
    SELECT record, unnest(json_keys(record)) AS column_name FROM usage_lines
), kinds AS (
    SELECT column_name,
           CASE json_type(record, column_name)
               WHEN 'NULL' THEN NULL WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
               WHEN 'DOUBLE' THEN 'number' WHEN 'VARCHAR' THEN 'string'
               ELSE lower(json_type(record, column_name)) END AS kind
    FROM fields
)
SELECT column_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('integer', 'number')) THEN 'number' ELSE 'string' END AS value_kind,
       count(kind) AS non_null_count
FROM kinds GROUP BY column_name
"""

FILES_BY_LANDING_RUN = """
SELECT file_path, CASE WHEN min(arrived_at) < TIMESTAMP '2025-04-01' THEN 1 ELSE 3 END AS run_no,
       count(*) AS line_count, sum(length(line_text))::bigint AS char_count
FROM feed_lines GROUP BY file_path
"""
