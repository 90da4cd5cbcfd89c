"""DuckDB SQL equivalents of the queries in :mod:`assayline.queries.coverage`."""

from assayline.queries.entities_sql import LINE_WATERMARK

RATES_PER_CANDIDATE_KEY = """
WITH source AS (
    SELECT unnest(['line_id', 'invoice_id', 'account_id']) AS candidate_key,
           unnest([line_id, invoice_id, account_id]) AS key
    FROM bronze_invoice_lines
), target AS (
    SELECT candidate_key, key, count(*) AS partners FROM (
        SELECT unnest(['line_id', 'invoice_id', 'account_id']) AS candidate_key,
               unnest([line_key, invoice_key, account_id]) AS key
        FROM silver_invoice_lines
    ) GROUP BY ALL
)
SELECT candidate_key, count(source.candidate_key) AS source_count,
       (SELECT count(*) FROM silver_invoice_lines) AS target_count, coalesce(sum(partners), 0)::bigint AS pairs,
       count(partners) AS matched_source_rows, coalesce(pairs / nullif(source_count, 0), 0) AS key_match_rate
FROM unnest(['line_id', 'invoice_id', 'account_id']) AS candidates (candidate_key)
LEFT JOIN source USING (candidate_key) LEFT JOIN target USING (candidate_key, key)
GROUP BY candidate_key
"""

UNMATCHED_KEYS = """
SELECT 'source_only' AS side, line_id AS key_value, count(*) AS row_count, max(modified_at) AS last_changed_at
FROM bronze_invoice_lines ANTI JOIN silver_invoice_lines ON line_id = line_key GROUP BY line_id
UNION ALL
SELECT 'target_only', line_key, count(*), max(updated_at)
FROM silver_invoice_lines ANTI JOIN bronze_invoice_lines ON line_id = line_key GROUP BY line_key
"""

MISSING_LINES = """
SELECT line_id, account_id, amount, landed_at,
       CASE WHEN line_id IS NULL THEN 'null_key' WHEN coalesce(qty, 0) <= 0 THEN 'dropped_by_rule'
            WHEN landed_at > TIMESTAMP '2025-06-24' THEN 'not_yet_published' ELSE 'lost' END AS reason
FROM bronze_invoice_lines ANTI JOIN silver_invoice_lines ON line_id = line_key
"""

DUPLICATE_KEYS = """
WITH versions AS (
    SELECT * EXCLUDE (landed_at), count(*) AS copies FROM bronze_invoice_lines GROUP BY ALL
), source AS (
    SELECT line_id AS key_value, sum(copies)::bigint AS copies, count(*) AS versions FROM versions GROUP BY ALL
), target AS (
    SELECT line_key AS key_value, count(*) AS copies FROM silver_invoice_lines GROUP BY ALL
)
SELECT key_value, coalesce(source.copies, 0) AS source_rows, coalesce(target.copies, 0) AS target_rows,
       coalesce(versions, 0) AS source_versions, source_rows * target_rows AS pairs
FROM source FULL JOIN target USING (key_value)
WHERE key_value IS NOT NULL AND greatest(source_rows, target_rows) > 1
"""

TOTALS_PER_MONTH_AND_CURRENCY = """
WITH lines AS (
    SELECT true AS in_source, modified_at, currency, amount FROM bronze_invoice_lines
    WHERE line_id IS NOT NULL AND qty > 0
    UNION ALL
    SELECT false, updated_at, currency_code, net_amount FROM silver_invoice_lines
)
SELECT date_trunc('month', modified_at)::date AS month_start, upper(trim(currency, ' ')) AS currency_code,
       count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS target_rows,
       coalesce(sum(amount) FILTER (in_source), 0)::decimal(28, 4) AS source_amount,
       coalesce(sum(amount) FILTER (NOT in_source), 0)::decimal(28, 4) AS target_amount,
       (target_amount - source_amount)::decimal(28, 4) AS amount_gap
FROM lines GROUP BY month_start, currency_code
"""

REFRESH_DIFFERENCES = """
WITH lines AS (
    SELECT true AS published, line_key, product_code, quantity, net_amount FROM silver_invoice_lines
    UNION ALL
    SELECT false, line_id, upper(sku), qty, amount::decimal(16, 2) FROM bronze_invoice_lines
    WHERE line_id IS NOT NULL AND qty > 0
)
SELECT line_key, product_code, quantity, net_amount, count(*) FILTER (published) AS published_rows,
       count(*) FILTER (NOT published) AS refreshed_rows
FROM lines GROUP BY ALL HAVING published_rows <> refreshed_rows
"""

SILVER_AFTER_REPLAY = f"""
WITH changed AS (SELECT line_id FROM bronze_invoice_lines WHERE modified_at > {LINE_WATERMARK})
SELECT line_key, account_id, product_code, quantity, net_amount, updated_at
FROM silver_invoice_lines ANTI JOIN changed ON line_id = line_key
UNION ALL
SELECT line_id, account_id, upper(sku), qty, amount::decimal(16, 2), modified_at
FROM bronze_invoice_lines SEMI JOIN changed USING (line_id) WHERE qty > 0
"""
