"""DuckDB SQL equivalents of the queries in :mod:`assayline.queries.quality`."""

from assayline.queries.entities_sql import DESCRIPTIONS

RULE_METRICS = """
WITH judged AS (
    SELECT line_id IS NOT NULL AND qty > 0 AS kept,
           [amount >= 0, lower(status) IN ('open', 'billed', 'paid', 'void', 'disputed'),
            coalesce(length(memo), 0) <= 255, line_id IS NOT NULL, qty > 0, currency IS NOT NULL] AS outcomes
    FROM bronze_invoice_lines
), rules (number, rule_name, rule_action) AS (
    VALUES (1, 'amount_not_negative', 'expect'), (2, 'known_status', 'expect'), (3, 'short_memo', 'expect'),
           (4, 'has_key', 'expect_or_drop'), (5, 'positive_quantity', 'expect_or_drop'),
           (6, 'has_currency', 'expect_or_fail')
), outcomes AS (
    SELECT kept, coalesce(unnest(outcomes), false) AS passed, generate_subscripts(outcomes, 1) AS number FROM judged
)
SELECT rule_name, rule_action, count(*) FILTER (passed) AS passed_rows, count(*) FILTER (NOT passed) AS failed_rows,
       count(*) FILTER (NOT passed AND kept) AS failed_rows_kept
FROM rules LEFT JOIN outcomes USING (number) GROUP BY ALL
"""

REJECTED_LINES = """
SELECT line_id, account_id, qty, amount, currency,
       if(amount >= 0, [], ['amount_not_negative']) || if(line_id IS NOT NULL, [], ['has_key'])
       || if(qty > 0, [], ['positive_quantity'])
       || if(regexp_full_match(currency, '[A-Z]{3}'), [], ['valid_currency']) AS failed_rules
FROM bronze_invoice_lines WHERE len(failed_rules) > 0
"""

LINES_WITHOUT_ACCOUNT = """
SELECT line_id, account_id, amount,
       CASE WHEN account_id IS NULL THEN 'no_account'
            WHEN account_id IN (SELECT account_id FROM raw_accounts) THEN 'dropped_account'
            ELSE 'unknown_account' END AS reason
FROM bronze_invoice_lines ANTI JOIN (FROM raw_accounts WHERE NOT is_deleted) USING (account_id)
"""

DESCRIPTION_VIOLATIONS = f"""
WITH {DESCRIPTIONS}, listed AS (
    SELECT unnest(fields) AS field, generate_subscripts(fields, 1) AS position
    FROM live WHERE connection_name = 'crm_main' AND object_name = 'Contact'
), described AS (
    SELECT column_name, (field ->> 'length')::int AS max_length,
           [choice ->> 'value' FOR choice IN json_extract(field, '$.picklistValues[*]')
            IF (choice ->> 'active') = 'true'] AS choices,
           if((field ->> 'nillable') = 'false', ['required'], [])
           || if(column_type = 'VARCHAR' AND max_length > 0, ['length'], [])
           || if(column_type = 'VARCHAR' AND len(choices) > 0, ['picklist'], []) AS checks
    FROM listed JOIN (DESCRIBE bronze_contacts) ON column_name = (field ->> 'name')
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY position) = 1
), cells AS (
    FROM (SELECT COLUMNS(*)::varchar FROM bronze_contacts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, check_name, count(cells.column_name) AS checked_rows,
       count(cells.column_name) FILTER (
           CASE check_name WHEN 'required' THEN cell IS NULL WHEN 'length' THEN length(cell) > max_length
                           ELSE NOT list_contains(choices, cell) END) AS violations
FROM (SELECT *, unnest(checks) AS check_name FROM described) LEFT JOIN cells USING (column_name)
GROUP BY ALL
"""
