"""DuckDB SQL equivalents of the queries in :mod:`assayline.queries.ingestion`."""

from assayline.queries.entities_sql import CRM, USAGE

CRM_SILVER_COLUMNS = f"""
WITH {CRM}, columns AS (
    SELECT entity, landing, unnest(names) AS column_name, generate_subscripts(names, 1)::int AS position
    FROM crm_entities
)
SELECT entity, landing, column_name, position, bronze_count, silver_count,
       count(*) FILTER (kept AND cells[position] IS NULL) AS null_count
FROM columns JOIN crm_counts USING (entity) LEFT JOIN crm_rows USING (entity)
GROUP BY ALL
"""

MART_ROW_COUNTS = """
WITH stages AS (
    SELECT line_id IS NOT NULL AS keyed, keyed AND lower(trim(status, ' ')) IN ('billed', 'paid') AS billed,
           billed AND amount >= 500 AS big
    FROM bronze_invoice_lines
)
SELECT 'invoice_line' AS entity, 'bronze_invoice_lines' AS input_table, count(*) AS bronze_count,
       count(*) FILTER (keyed) AS silver_count
FROM stages
UNION ALL SELECT 'billed_line', 'mart_silver_line', count(*) FILTER (keyed), count(*) FILTER (billed) FROM stages
UNION ALL SELECT 'big_line', 'mart_silver_billed', count(*) FILTER (billed), count(*) FILTER (big) FROM stages
"""

SILVER_ACCOUNTS = r"""
SELECT account_id, trim(account_name, ' ') AS company,
       coalesce(nullif(lower(trim(industry, ' ')), ''), 'unknown') AS sector,
       upper(trim(country, ' ')) AS country_code,
       try_cast(regexp_extract(annual_revenue, '^ *([+-]?[\d.]+) *$', 1) AS decimal(16, 2)) AS revenue,
       try_cast(regexp_extract(employees, '^ *([+-]?\d+) *$', 1) AS int) AS headcount,
       try_cast(regexp_extract(created_on, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS date) AS created_date, is_deleted
FROM raw_accounts WHERE account_id IS NOT NULL AND NOT is_deleted
"""

SILVER_CONTACTS = """
SELECT contact_id AS contact_key, account_id, lower(trim(email, ' ')) AS email_address, address.city AS city,
       coalesce(len(tags), 0)::int AS tag_count, custom_fields['cf_001'] AS segment,
       opted_out IS NOT TRUE AS reachable, modified_at AS updated_at
FROM bronze_contacts WHERE contact_id IS NOT NULL AND email LIKE '%@%'
"""

SILVER_USAGE = f"""
WITH {USAGE}
SELECT usage_id AS usage_key, account_id, lower(trim(meter, ' ')) AS meter_name, units,
       try_strptime(occurred_at, '%Y-%m-%dT%H:%M:%S') AS used_at
FROM usage WHERE usage_id IS NOT NULL AND units >= 0
"""

SILVER_AFTER_EACH_REFRESH = """
WITH keyed AS (
    SELECT count(*) AS silver_count, coalesce(sum(qty), 0)::bigint AS quantity_sum
    FROM bronze_invoice_lines WHERE line_id IS NOT NULL
), large AS (
    SELECT count(*), coalesce(sum(qty), 0)::bigint FROM bronze_invoice_lines WHERE amount >= 100 AND qty > 0
), violating AS (
    SELECT count(*) FROM bronze_invoice_lines WHERE (qty > 0) IS NOT TRUE
)
SELECT 1 AS refresh_no, 'succeeded' AS state, 0::bigint AS violations, * FROM keyed
UNION ALL SELECT 2, 'failed', (FROM violating), * FROM keyed WHERE (FROM violating) > 0
UNION ALL SELECT 2, 'succeeded', 0, * FROM large WHERE (FROM violating) = 0
UNION ALL SELECT 3, 'succeeded', 0, * FROM large
"""

ACCOUNT_TABLE_PROPERTIES = """
WITH properties AS (
    SELECT unnest(map_entries(map_concat(coalesce(table_properties, MAP {}), MAP {
        'generated_by': 'ingest_engine', 'ingest.dataflow_id': dataflow_id,
        'ingest.spec_version': spec_version::varchar, 'ingest.framework_version': '1.3.0', 'ingest.env': 'dev'
    })), recursive := true)
    FROM dataflow_spec WHERE dataflow_id = 'crm.account'
)
SELECT unnest(['bronze', 'silver']) AS layer, key AS property_name, value AS property_value,
       unnest((SELECT [count(*), count(account_id) FILTER (NOT is_deleted)] FROM raw_accounts)) AS row_count
FROM properties WHERE value IS NOT NULL
"""
