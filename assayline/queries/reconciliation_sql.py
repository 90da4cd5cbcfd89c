"""DuckDB SQL equivalents of the queries in :mod:`assayline.queries.reconciliation`, with the spec rules inlined."""

from assayline.queries.entities_sql import abs_diff, match_rate_aggregates

_LINE_COLUMNS = "['account_id', 'product_code', 'quantity', 'net_amount', 'currency_code', 'line_status', 'line_note']"
_CONTACT_COLUMNS = """['account_id', 'display_name', 'stage', 'no_contact', 'tag_list', 'postal_address',
    'email_address', 'phone_number', 'lead_score']"""


def _line_pairs(condition: str) -> str:
    return f"""
    line_pairs AS (
        SELECT line_id, {_LINE_COLUMNS} AS names,
               [bronze.account_id::varchar, upper(sku), qty::varchar, amount::decimal(16, 2)::varchar, currency, status,
                memo] AS source_values,
               [silver.account_id::varchar, product_code, quantity::varchar, net_amount::varchar, currency_code,
                line_status, line_note] AS target_values,
               [source_values[cell] IS DISTINCT FROM target_values[cell] FOR cell IN range(1, 8)] AS strict_flags,
               strict_flags[1:3] || [{abs_diff("amount::decimal(16, 2)", "net_amount")} > 0.01::double, strict_flags[5],
                                     lower(status) IS DISTINCT FROM lower(line_status), strict_flags[7]] AS flags
        FROM bronze_invoice_lines AS bronze JOIN silver_invoice_lines AS silver ON {condition}
    )"""


_CONTACT_PAIRS = f"""
contact_pairs AS (
    SELECT {_CONTACT_COLUMNS} AS names,
           [bronze.account_id IS DISTINCT FROM silver.account_id, trim(full_name, ' ') IS DISTINCT FROM display_name,
            lifecycle IS DISTINCT FROM stage, opted_out IS DISTINCT FROM no_contact, tags IS DISTINCT FROM tag_list,
            address IS DISTINCT FROM postal_address, email IS DISTINCT FROM email_address,
            phone IS DISTINCT FROM phone_number, score IS DISTINCT FROM lead_score] AS strict_flags,
           strict_flags[1:6] || [lower(trim(email, ' ')) IS DISTINCT FROM lower(trim(email_address, ' ')),
                                 translate(phone, ' -', '') IS DISTINCT FROM translate(phone_number, ' -', ''),
                                 {abs_diff("score", "lead_score")} > 0.1::double] AS flags
    FROM bronze_contacts AS bronze JOIN silver_contacts AS silver ON contact_id = contact_key
)"""

BILLING_MATCH_RATES = f"""
WITH {_line_pairs("line_id = line_key")}, {_CONTACT_PAIRS}
SELECT 'rec-1' AS recon_id, 'invoice_line' AS entity, (SELECT count(*) FROM bronze_invoice_lines) AS source_count,
       (SELECT count(*) FROM silver_invoice_lines) AS target_count,
       {match_rate_aggregates("(SELECT count(*) FROM bronze_invoice_lines)")}
FROM line_pairs
UNION ALL
SELECT 'rec-1', 'contact', (SELECT count(*) FROM bronze_contacts), (SELECT count(*) FROM silver_contacts),
       {match_rate_aggregates("(SELECT count(*) FROM bronze_contacts)")}
FROM contact_pairs
"""

SAMPLED_LINE_DIFFERENCES = f"""
WITH {_line_pairs("line_id = line_key")}, cells AS (
    SELECT line_id, unnest(names) AS column_name, unnest(source_values) AS source_value,
           unnest(target_values) AS target_value, unnest(flags) AS differs
    FROM line_pairs
)
SELECT 'rec-1' AS recon_id, 'invoice_line' AS entity, line_id::varchar AS key_value, column_name, source_value,
       target_value
FROM cells WHERE differs
QUALIFY row_number() OVER (
    PARTITION BY column_name ORDER BY line_id, source_value NULLS FIRST, target_value NULLS FIRST
) <= 25
"""

LEDGER_RESULTS_WITH_STATUS = f"""
WITH {_line_pairs("invoice_id = invoice_key")}
SELECT * EXCLUDE (attr_match_rate) FROM (
    SELECT 'rec-1' AS recon_id, 'run-1' AS run_id, 'failed' AS status, 'invoice' AS entity,
           (SELECT count(*) FROM bronze_invoice_lines) AS source_count,
           {match_rate_aggregates("(SELECT count(*) FROM bronze_invoice_lines)")}
    FROM line_pairs
)
UNION ALL
SELECT 'rec-2', 'rec-2', 'succeeded', 'tax_contact', count(*),
       coalesce((SELECT count(*) FROM bronze_contacts JOIN silver_contacts ON contact_id = contact_key)
                / nullif(count(*), 0), 0), 1
FROM bronze_contacts
"""

MISMATCHES_PER_COLUMN = f"""
WITH {_line_pairs("line_id = line_key")}, {_CONTACT_PAIRS}, cells AS (
    SELECT 'invoice_line' AS entity, unnest(names) AS column_name, unnest(flags) AS differs,
           unnest(strict_flags) AS strictly_differs
    FROM line_pairs
    UNION ALL
    SELECT 'contact', unnest(names), unnest(flags), unnest(strict_flags) FROM contact_pairs
), compared AS (
    SELECT 'invoice_line' AS entity, unnest({_LINE_COLUMNS}) AS column_name
    UNION ALL
    SELECT 'contact', unnest({_CONTACT_COLUMNS})
)
SELECT entity, column_name, count(differs) AS pairs, count(*) FILTER (differs) AS mismatches,
       count(*) FILTER (strictly_differs) AS strict_mismatches
FROM compared LEFT JOIN cells USING (entity, column_name) GROUP BY ALL
"""

MISMATCHES_IN_CONTEXT = """
WITH pairs AS (
    SELECT [CASE WHEN upper(currency) = 'JPY' THEN round(round(amount, 2)) IS DISTINCT FROM round(net_amount)
                 ELSE round(amount, 2) IS DISTINCT FROM net_amount END,
            (channel IS DISTINCT FROM 'reseller') AND (lower(status) IS DISTINCT FROM lower(line_status)),
            qty IS DISTINCT FROM quantity] AS flags
    FROM bronze_invoice_lines JOIN silver_invoice_lines ON line_id = line_key
)
SELECT column_name, count(flags) AS pairs, count(*) FILTER (flags[cell]) AS mismatches,
       coalesce(avg((NOT list_bool_or(flags))::int), 0) AS row_match_rate
FROM (VALUES (1, 'net_amount'), (2, 'line_status'), (3, 'quantity')) AS names (cell, column_name)
LEFT JOIN pairs ON true GROUP BY column_name
"""
