"""DuckDB reference queries for :mod:`assayline.queries.comparisons`."""

from assayline.queries.entities_sql import (
    LINE_FLAGS,
    LINE_PAIRS,
    LINE_WATERMARK,
    abs_diff,
    match_rate_aggregates,
)

_CONTACT_JOIN = "bronze_contacts JOIN silver_contacts ON contact_id = contact_key"

FLAGGED_LINE_PAIRS = f"""
WITH {LINE_PAIRS}
SELECT line_id,
       flags[1]::int AS diff_product_code, upper(sku) AS srcv_product_code, product_code AS tgtv_product_code,
       flags[2]::int AS diff_quantity, qty::varchar AS srcv_quantity, quantity::varchar AS tgtv_quantity,
       flags[3]::int AS diff_line_status, status AS srcv_line_status, line_status AS tgtv_line_status,
       flags[4]::int AS diff_net_amount, amount::varchar AS srcv_net_amount, net_amount::varchar AS tgtv_net_amount
FROM line_pairs
"""

NESTED_DIFFERENCES = f"""
SELECT contact_id, tags IS DISTINCT FROM tag_list AS tags_differ,
       list_sort(list_distinct([[tag] FOR tag IN tags]))
           IS DISTINCT FROM list_sort(list_distinct([[tag] FOR tag IN tag_list])) AS tag_sets_differ,
       address IS DISTINCT FROM postal_address AS address_differs,
       list_sort(map_entries(custom_fields)) IS DISTINCT FROM list_sort(map_entries(extras)) AS custom_differs
FROM {_CONTACT_JOIN}
WHERE tags_differ OR tag_sets_differ OR address_differs OR custom_differs
"""

MISMATCHES_PER_TOLERANCE = f"""
WITH gaps AS (
    SELECT 'net_amount' AS column_name, {abs_diff("amount", "net_amount")} AS gap
    FROM bronze_invoice_lines JOIN silver_invoice_lines ON line_id = line_key
    UNION ALL
    SELECT 'lead_score', {abs_diff("score", "lead_score")} FROM {_CONTACT_JOIN}
), limits AS (
    SELECT column_name, unnest(['0', '0.005', '0.01', '0.1', '1', '100']) AS gap_limit
    FROM unnest(['net_amount', 'lead_score']) AS columns (column_name)
)
SELECT column_name, gap_limit, count(gap) AS pairs,
       count(*) FILTER (isnan(gap) OR gap > gap_limit::double) AS mismatches
FROM limits LEFT JOIN gaps USING (column_name) GROUP BY ALL
"""

RATES_PER_KEY_MODE = f"""
WITH pairs AS (
    SELECT unnest(if(line_no = line_number, ['first', 'all'], ['first'])) AS key_mode, {LINE_FLAGS} AS flags
    FROM bronze_invoice_lines JOIN silver_invoice_lines ON invoice_id = invoice_key
)
SELECT key_mode, (SELECT count(*) FROM bronze_invoice_lines) AS source_count,
       (SELECT count(*) FROM silver_invoice_lines) AS target_count, count(flags) AS pairs,
       {match_rate_aggregates("(SELECT count(*) FROM bronze_invoice_lines)")}
FROM unnest(['first', 'all']) AS modes (key_mode) LEFT JOIN pairs USING (key_mode) GROUP BY key_mode
"""

CUSTOM_FIELD_MISMATCHES = f"""
WITH pairs AS (
    SELECT [custom_fields[printf('cf_%03d', number)] IS DISTINCT FROM extras[printf('cf_%03d', number)]
            FOR number IN range(1, 121)] AS flags
    FROM {_CONTACT_JOIN}
), overall AS (
    SELECT count(*) AS pairs, {match_rate_aggregates("1")} FROM pairs
), cells AS (
    SELECT unnest(flags) AS differs, generate_subscripts(flags, 1) AS number FROM pairs
)
SELECT printf('cf_%03d', number) AS column_name, count(*) FILTER (differs) AS mismatches, pairs, row_match_rate,
       attr_match_rate
FROM (SELECT *, unnest(range(1, 121)) AS number FROM overall) LEFT JOIN cells USING (number) GROUP BY ALL
"""

RATES_PER_ACCOUNT = f"""
WITH {LINE_PAIRS}, accounts AS (
    SELECT account_id, count(*) AS source_count FROM bronze_invoice_lines GROUP BY account_id
)
SELECT accounts.account_id, source_count, count(flags) AS pairs, {match_rate_aggregates("source_count")}
FROM accounts LEFT JOIN line_pairs ON accounts.account_id IS NOT DISTINCT FROM line_pairs.account_id
GROUP BY accounts.account_id, source_count
"""

RECENT_COUNTS_PER_DAY = f"""
WITH {LINE_PAIRS}, counted AS (
    SELECT modified_at, NULL AS differs FROM bronze_invoice_lines
    UNION ALL
    SELECT modified_at, differs FROM line_pairs
)
SELECT modified_at::date AS modified_on, count(*) - count(differs) AS source_count, count(differs) AS pairs,
       count(*) FILTER (differs) AS differing_pairs
FROM counted WHERE modified_at > {LINE_WATERMARK} - INTERVAL 7 DAY GROUP BY ALL
"""

TOP_VALUE_DIFFERENCES = f"""
WITH {LINE_PAIRS}, cells AS (
    SELECT unnest(['product_code', 'quantity', 'line_status', 'net_amount']) AS column_name, unnest(flags) AS differs,
           unnest([upper(sku), qty::varchar, status, amount::varchar]) AS source_value,
           unnest([product_code, quantity::varchar, line_status, net_amount::varchar]) AS target_value
    FROM line_pairs
)
SELECT column_name,
       row_number() OVER (
           PARTITION BY column_name ORDER BY count(*) DESC, source_value NULLS FIRST, target_value NULLS FIRST
       )::int AS position,
       source_value, target_value, count(*) AS mismatches
FROM cells WHERE differs GROUP BY column_name, source_value, target_value QUALIFY position <= 10
"""

MISMATCHES_PER_CAUSE = f"""
WITH {LINE_PAIRS}, cells AS (
    SELECT generate_subscripts(flags, 1) AS cell, unnest(flags) AS differs, modified_at = updated_at AS same
    FROM line_pairs
)
SELECT column_name, count(*) FILTER (differs) AS mismatches, count(*) FILTER (differs AND same) AS same_version,
       count(*) FILTER (differs AND NOT same) AS other_version,
       count(*) FILTER (differs AND same IS NULL) AS unknown_version
FROM (VALUES (1, 'product_code'), (2, 'quantity'), (3, 'line_status'), (4, 'net_amount')) AS names (cell, column_name)
LEFT JOIN cells USING (cell) GROUP BY column_name
"""
