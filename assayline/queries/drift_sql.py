"""DuckDB SQL equivalents of the queries in :mod:`assayline.queries.drift`."""

from assayline.queries.entities_sql import DESCRIPTIONS, DRIFT, SPECS

DRIFT_EVENTS = f"""
WITH {DRIFT}
SELECT dataflow_group AS source, entity, 'run-1' AS run_id, 'missing' AS kind, unnest(missing) AS column_name, policy
FROM drift WHERE NOT group_blocked
UNION ALL
SELECT dataflow_group, entity, 'run-1', 'added', unnest(added), policy FROM drift WHERE NOT group_blocked
"""

DRIFT_VERDICTS = f"""
WITH {DRIFT}
SELECT dataflow_group AS source, entity,
       CASE WHEN group_blocked THEN 'blocked' WHEN NOT describable THEN 'not_describable'
            WHEN missing IS NULL THEN 'skipped' WHEN len(missing) > 0 THEN 'missing'
            WHEN len(added) > 0 THEN 'added' ELSE 'ok' END AS verdict,
       if(group_blocked, NULL, len(missing)) AS missing_count, if(group_blocked, NULL, len(added)) AS added_count,
       policy, bool_or(policy = 'fail' AND verdict = 'missing') OVER (PARTITION BY dataflow_group) AS source_halts
FROM drift
"""

FIELD_CATALOG = f"""
WITH {DESCRIPTIONS}, fields AS (
    SELECT connection_name, object_name, generate_subscripts(fields, 1)::int AS position, unnest(fields) AS field
    FROM live
)
SELECT connection_name, object_name, position, field ->> 'name' AS field_name, field ->> 'type' AS field_type,
       if(json_exists(field, 'nillable'), (field ->> 'nillable')::boolean, true) AS is_nullable,
       (field ->> 'length')::int AS max_length,
       [choice ->> 'value' FOR choice IN json_extract(field, '$.picklistValues[*]')
        IF (choice -> 'active') = 'true'] AS picklist_values,
       coalesce((field -> 'calculated') = 'true', false) AS calculated,
       coalesce(field_type IN ('address', 'location', 'base64', 'complexvalue'), false) AS compound
FROM fields
"""

INPUT_TABLE_DRIFT = f"""
WITH {SPECS}, tables AS (
    SELECT table_name AS input_table, list(column_name ORDER BY column_name) AS names FROM information_schema.columns
    WHERE table_name IN ('raw_accounts', 'bronze_contacts', 'bronze_invoice_lines') GROUP BY table_name
)
SELECT dataflow_id, input_table,
       [name FOR name IN coalesce(select_columns, []) IF NOT list_contains(names, name)] AS missing_columns,
       [name FOR name IN names IF NOT list_contains(coalesce(select_columns, []), name)] AS added_columns
FROM specs JOIN tables USING (input_table) WHERE active
"""

FIELD_CHANGES = f"""
WITH {DESCRIPTIONS}, steps AS (
    SELECT *, lag(fetch_id) OVER (PARTITION BY connection_name, object_name ORDER BY fetched_at, fetch_id) AS earlier_id
    FROM calls WHERE fields IS NOT NULL
), fields AS (
    SELECT fetch_id, field ->> 'name' AS field_name, field ->> 'type' AS type
    FROM (SELECT fetch_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS position FROM steps)
    QUALIFY row_number() OVER (PARTITION BY fetch_id, field_name ORDER BY position) = 1
), earlier AS (
    SELECT steps.fetch_id, field_name, type FROM steps JOIN fields ON fields.fetch_id = earlier_id
)
SELECT connection_name, object_name, fetch_id, fetched_at, field_name,
       CASE WHEN earlier.field_name IS NULL THEN 'added' WHEN fields.field_name IS NULL THEN 'removed'
            WHEN earlier.type IS DISTINCT FROM fields.type THEN 'retyped' END AS kind,
       earlier.type AS old_type, fields.type AS new_type
FROM earlier FULL JOIN fields USING (fetch_id, field_name) JOIN steps USING (fetch_id)
WHERE earlier_id IS NOT NULL AND kind IS NOT NULL
"""

BROKEN_COLUMNS = f"""
WITH {DRIFT}
SELECT dataflow_id, column_name,
       list_sort(list_distinct([rule ->> 'target' FOR rule IN coalesce(rules, []) IF (rule ->> 'name') = column_name]))
           AS silver_columns,
       coalesce(list_contains([key ->> 'source' FOR key IN keys], column_name), false) AS breaks_key,
       coalesce(cursor_column = column_name, false) AS breaks_cursor,
       coalesce(list_contains(cluster_by, column_name), false) AS breaks_clustering
FROM (SELECT *, unnest(list_distinct(missing)) AS column_name FROM drift)
"""

RENAME_CANDIDATES = f"""
WITH {DRIFT}, lost AS (
    SELECT dataflow_id, unnest(list_distinct(missing)) AS missing_column FROM drift
), gained AS (
    SELECT dataflow_id, unnest(added) AS candidate_column FROM drift
), scored AS (
    -- DuckDB counts edits in bytes, so each distinct letter of a pair is first given a one-byte code.
    SELECT *, replace(lower(missing_column), '_', '') AS lost_name,
           replace(lower(candidate_column), '_', '') AS new_name,
           array_to_string(list_distinct(string_split(lost_name || new_name, '')), '') AS letters,
           array_to_string([chr(code::int) FOR code IN range(1, 128)], '') AS codes,
           levenshtein(translate(lost_name, letters, codes), translate(new_name, letters, codes))::int AS edit_distance
    FROM lost JOIN gained USING (dataflow_id)
)
SELECT dataflow_id, missing_column, candidate_column, edit_distance
FROM lost LEFT JOIN (FROM scored WHERE edit_distance <= 3) USING (dataflow_id, missing_column)
QUALIFY row_number() OVER (PARTITION BY dataflow_id, missing_column ORDER BY edit_distance, candidate_column) = 1
"""
