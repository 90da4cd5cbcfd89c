"""DuckDB common table expressions (CTEs) and SQL helpers shared by the other ``*_sql`` modules."""

from __future__ import annotations


def json_object_list(column: str) -> str:
    """Build SQL to parse a JSON array of objects. Null or empty input yields an empty list; invalid input, null."""
    return f"""
    CASE WHEN coalesce({column}, '') = '' THEN []::JSON[]
         WHEN NOT json_valid({column}) THEN NULL
         WHEN json_type({column}) = 'ARRAY' AND list_has_all(['OBJECT'], json_type({column}, '$[*]'))
         THEN json_extract({column}, '$[*]') END"""


def json_object(column: str) -> str:
    """Build SQL that returns the column value if it is a valid JSON object, otherwise null."""
    return f"CASE WHEN NOT json_valid({column}) THEN NULL WHEN json_type({column}) = 'OBJECT' THEN {column} END"


def format_watermark(timestamp_expr: str) -> str:
    """Build SQL to format a timestamp as a watermark string."""
    return f"replace(strftime({timestamp_expr}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"


def abs_diff(source: str, target: str) -> str:
    return f"abs(coalesce({source}::double, 0) - coalesce({target}::double, 0))"


def match_rate_aggregates(source_count: str) -> str:
    """Build SQL aggregates for key, row and attribute match rates from each row pair's mismatch ``flags`` list."""
    return f"""
    coalesce(count(flags) / nullif({source_count}, 0), 0) AS key_match_rate,
    coalesce(avg((NOT list_bool_or(flags))::int), 0) AS row_match_rate,
    coalesce(1 - avg(list_avg(flags::int[])), 0) AS attr_match_rate"""


SPECS = rf"""
decoded_specs AS (
    SELECT *, coalesce(is_active, false) AS active,
           nullif(target_details['bronze_table'], '') AS bronze_table,
           nullif(target_details['silver_table'], '') AS silver_table,
           nullif(source_details['cursor_column'], '') AS cursor_column,
           CASE WHEN source_format = 'cloudfiles' AND source_details['path'] <> '' THEN 'stream'
                WHEN source_format = 'delta' AND source_details['raw_table'] <> '' THEN 'snapshot'
                ELSE 'external' END AS landing,
           CASE landing WHEN 'snapshot' THEN source_details['raw_table']
                        WHEN 'external' THEN bronze_table END AS input_table,
           {json_object_list("column_transforms")} AS rules,
           {json_object_list("primary_keys")} AS keys,
           [try_cast(regexp_extract(piece, '^\s*([+-]?\d+)\s*$', 1) AS hugeint)
            FOR piece IN string_split(framework_min_version, '.')[1:3]] AS version,
           coalesce(active AND list_count(version) = len(version) AND version > [1, 3, 0], false) AS too_new
    FROM dataflow_spec
), specs AS (
    SELECT *, bool_or(too_new) OVER (PARTITION BY dataflow_group) AS group_blocked FROM decoded_specs
)"""

DESCRIPTIONS = f"""
answers AS (
    SELECT DISTINCT *, CASE WHEN http_status = 200 THEN {json_object("body")} END AS document FROM source_describes
), calls AS (
    SELECT connection_name, object_name, fetch_id, fetched_at,
           CASE WHEN json_type(document, '$.fields') = 'ARRAY'
                 AND list_count(json_extract_string(document, '$.fields[*].name'))
                     = json_array_length(document, '$.fields')
                THEN json_extract(document, '$.fields[*]') END AS fields
    FROM answers
), live AS (
    SELECT *, [field ->> 'name' FOR field IN fields] AS names FROM calls
    QUALIFY row_number() OVER (PARTITION BY connection_name, object_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

DRIFT = f"""
{SPECS}, {DESCRIPTIONS}, addressed AS (
    SELECT *, coalesce(select_columns, []) AS selected,
           coalesce(source_format IN ('delta', 'lakeflow_connect') AND source_details['source_object'] <> '', false)
               AS describable
    FROM specs WHERE active
), drift AS (
    SELECT addressed.*,
           CASE WHEN names IS NOT NULL THEN [name FOR name IN selected IF list_contains(names, name) IS NOT TRUE] END
               AS missing,
           [name FOR name IN list_distinct(names) IF NOT list_contains(selected, name)] AS added,
           coalesce((SELECT min(drift_policy) FROM batch_config WHERE source = dataflow_group AND drift_policy <> ''),
                    'warn') AS policy
    FROM addressed LEFT JOIN live
      ON describable AND object_name = source_details['source_object']
     AND connection_name = coalesce(nullif(source_details['connection'], ''), dataflow_group || '_sample')
)"""


def _extract_integer_field(name: str) -> str:
    is_integer = f"json_type(record, '{name}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(record ->> '{name}' AS bigint) END AS {name}"


USAGE = f"""
usage_lines AS (
    SELECT file_path, {json_object("line_text")} AS record FROM feed_lines
    WHERE folder = 'landing/usage' AND trim(line_text, ' ' || chr(9)) <> ''
), usage AS (
    SELECT {_extract_integer_field("usage_id")}, {_extract_integer_field("account_id")}, record ->> 'meter' AS meter,
           {_extract_integer_field("units")}, record ->> 'occurred_at' AS occurred_at
    FROM usage_lines
)"""

PAYMENTS = r"""
payment_fields AS (
    SELECT [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM feed_lines WHERE folder = 'landing/payments' AND line_no > 1 AND trim(line_text, ' ' || chr(9)) <> ''
), payments AS (
    SELECT try_cast(fields[1] AS bigint) AS payment_id, try_cast(fields[2] AS bigint) AS invoice_id,
           try_cast(fields[3] AS decimal(14, 2)) AS amount, fields[4] AS pay_method,
           try_cast(regexp_extract(fields[5], '^\d{4}-\d\d-\d\d$') AS date) AS paid_on, fields[6] AS payer_note
    FROM payment_fields
)"""

# The CRM source's bronze tables, with the silver column mappings and drop rules from their specs.
CRM = rf"""
{USAGE}, {PAYMENTS}, crm_rows AS (
    SELECT 'account' AS entity, account_id::varchar AS key, account_id IS NOT NULL AND NOT is_deleted AS kept,
           [account_id::varchar, trim(account_name, ' '), coalesce(nullif(lower(trim(industry, ' ')), ''), 'unknown'),
            upper(trim(country, ' ')), try_cast(annual_revenue AS decimal(16, 2))::varchar,
            try_cast(employees AS int)::varchar,
            try_cast(regexp_extract(created_on, '^\d{{4}}-\d\d-\d\d$') AS date)::varchar, is_deleted::varchar,
            row_version::varchar] AS cells
    FROM raw_accounts
    UNION ALL
    SELECT 'contact', contact_id, contact_id IS NOT NULL,
           [contact_id, account_id::varchar, nullif(lower(trim(email, ' ')), ''), address.city, lower(lifecycle),
            (opted_out IS NOT TRUE)::varchar]
    FROM bronze_contacts
    UNION ALL
    SELECT 'payment', payment_id::varchar, amount > 0,
           [payment_id::varchar, invoice_id::varchar, amount::varchar, lower(trim(pay_method, ' '))]
    FROM payments
    UNION ALL
    SELECT 'usage', usage_id::varchar, usage_id IS NOT NULL AND units >= 0,
           [usage_id::varchar, account_id::varchar, lower(trim(meter, ' ')), units::varchar,
            try_cast(occurred_at[1:10] AS date)::varchar]
    FROM usage
), crm_entities (entity, landing, names, exact_cells, loose_cell, tolerance) AS (
    VALUES ('account', 'snapshot',
            ['account_id', 'company', 'sector', 'country_code', 'revenue', 'headcount', 'created_date', 'is_deleted',
             'row_version'], [2, 3, 4, 6, 7, 8], [5], 0.01::double),
           ('contact', 'external', ['contact_key', 'account_id', 'email_address', 'city', 'stage', 'reachable'],
            [2, 3, 4, 5, 6], [], NULL),
           ('payment', 'stream', ['payment_key', 'invoice_id', 'paid', 'pay_method'], [2, 4], [3], 0.01),
           ('usage', 'stream', ['usage_key', 'account_id', 'meter_name', 'units', 'usage_date'], [2, 3, 5], [4], 0)
), crm_counts AS (
    SELECT entity, count(cells) AS bronze_count, count(*) FILTER (kept) AS silver_count
    FROM crm_entities LEFT JOIN crm_rows USING (entity) GROUP BY entity
)"""

LINE_FLAGS = f"""[upper(sku) IS DISTINCT FROM product_code, qty IS DISTINCT FROM quantity,
    lower(status) IS DISTINCT FROM lower(line_status), {abs_diff("amount", "net_amount")} > 0.01::double]"""

LINE_PAIRS = f"""
line_pairs AS (
    SELECT bronze.*, silver.* EXCLUDE (account_id), {LINE_FLAGS} AS flags, list_bool_or(flags) AS differs
    FROM bronze_invoice_lines AS bronze JOIN silver_invoice_lines AS silver ON line_id = line_key
)"""

LINE_WATERMARK = """(
    SELECT coalesce(max(try_cast(last_value AS timestamp)), '-infinity') FROM watermarks
    WHERE source = 'billing' AND entity = 'invoice_line'
)"""
