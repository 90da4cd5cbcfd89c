"""DuckDB SQL equivalents of the queries in :mod:`assayline.queries.specs`."""

from assayline.queries.entities_sql import SPECS, json_object

SOURCE_SUMMARY = f"""
WITH {SPECS}
SELECT dataflow_group, coalesce(list(entity ORDER BY entity) FILTER (active), []) AS active_entities,
       coalesce(list(dataflow_id ORDER BY dataflow_id) FILTER (NOT active), []) AS tombstoned_ids,
       count(*) FILTER (active AND landing = 'stream') AS stream_count,
       count(*) FILTER (active AND landing = 'snapshot') AS snapshot_count,
       count(*) FILTER (active AND landing = 'external') AS external_count
FROM specs GROUP BY dataflow_group
"""

VERSION_COMPATIBILITY = f"WITH {SPECS} SELECT dataflow_id, dataflow_group, too_new, group_blocked FROM specs WHERE active"

COLUMN_RULES = f"""
WITH {SPECS}
SELECT dataflow_id, position, rule ->> 'name' AS source_column, rule ->> 'target' AS target_column,
       rule ->> 'type' AS declared_type, nullif(rule ->> 'transform', '') AS transform_sql,
       NOT json_exists(rule, '$.compare.enabled')
           OR coalesce((rule ->> '$.compare.enabled') = 'true', false) AS compared,
       rule ->> '$.compare.normalize' AS normalize_sql,
       coalesce(contains(normalize_sql, 'value'), false) AS normalize_applies,
       (rule ->> '$.compare.tolerance')::double AS max_gap
FROM (SELECT dataflow_id, generate_subscripts(rules, 1)::int AS position, unnest(rules) AS rule FROM specs)
"""

QUALITY_RULES = f"""
WITH actions AS (
    SELECT dataflow_id, {json_object("data_quality_expectations")} AS document,
           unnest(['expect', 'expect_or_drop', 'expect_or_fail']) AS rule_action
    FROM dataflow_spec
), chosen AS (
    SELECT dataflow_id, rule_action,
           if(rule_action = 'expect' AND coalesce(len(json_keys(document, 'expect')), 0) = 0,
              document -> 'expect_or_warn', json_extract(document, rule_action))::MAP(varchar, varchar) AS rules
    FROM actions
)
SELECT dataflow_id, rule_action, unnest(map_keys(rules)) AS rule_name, unnest(map_values(rules)) AS predicate_sql
FROM chosen
"""

KEY_PAIRS = f"""
WITH {SPECS}
SELECT dataflow_id, position, key ->> 'source' AS source_column, key ->> 'target' AS target_column,
       len(keys)::int AS key_width, position = 1 AS used_for_matching
FROM (SELECT dataflow_id, keys, generate_subscripts(keys, 1)::int AS position, unnest(keys) AS key FROM specs)
"""

SPEC_PROBLEMS = f"""
WITH {SPECS}, active_specs AS (
    SELECT *, [rule ->> 'name' FOR rule IN rules] AS names, [rule ->> 'target' FOR rule IN rules] AS targets,
           count(silver_table) OVER (PARTITION BY silver_table) AS writers
    FROM specs WHERE active
), checks AS (
    SELECT dataflow_id, bronze_table IS NULL AS no_bronze_table, silver_table IS NULL AS no_silver_table,
           writers > 1 AS shared_silver_table, rules IS NULL AS bad_transforms, keys IS NULL AS bad_keys,
           data_quality_expectations <> '' AND {json_object("data_quality_expectations")} IS NULL AS bad_expectations,
           len(rules) = 0 AS no_transforms, len(keys) = 0 AS no_key,
           list_count(names || targets) < 2 * len(rules) AS incomplete_transform,
           list_unique(targets) < list_count(targets) AS repeated_target,
           landing <> 'external' AND len(select_columns) > 0 AND NOT list_has_all(select_columns, names)
               AS unselected_column
    FROM active_specs
)
SELECT dataflow_id, problem FROM checks UNPIVOT (found FOR problem IN (COLUMNS(* EXCLUDE dataflow_id))) WHERE found
"""

_DEPENDENCY_CTES = f"""
{SPECS}, feeds AS (
    SELECT DISTINCT writer.dataflow_id AS feeder, writer.active AS feeder_active, reader.dataflow_id AS fed
    FROM (SELECT *, unnest([silver_table, if(landing = 'external', NULL, bronze_table)]) AS written
          FROM specs) AS writer
    JOIN specs AS reader ON reader.active AND reader.input_table = written
)"""

REFRESH_STAGES = f"""
WITH RECURSIVE {_DEPENDENCY_CTES}, downstream AS (
    SELECT feeder, fed FROM feeds WHERE feeder_active
    UNION
    SELECT downstream.feeder, feeds.fed FROM downstream JOIN feeds ON downstream.fed = feeds.feeder
), runnable AS (
    SELECT dataflow_id FROM specs WHERE active
    EXCEPT
    SELECT fed FROM downstream WHERE feeder IN (SELECT feeder FROM downstream WHERE feeder = fed)
), chains AS (
    SELECT dataflow_id, 0 AS length FROM runnable
    UNION
    SELECT fed, length + 1 FROM chains JOIN feeds ON feeder = dataflow_id WHERE fed IN (FROM runnable)
)
SELECT dataflow_id, (SELECT count(*) FROM feeds WHERE feeder_active AND fed = dataflow_id) AS feeder_count,
       (SELECT max(length) FROM chains WHERE chains.dataflow_id = specs.dataflow_id) AS wave
FROM specs WHERE active
"""

TOMBSTONE_IMPACT = f"""
WITH RECURSIVE {_DEPENDENCY_CTES}, reached (tombstoned_id, affected_id, hops) USING KEY (tombstoned_id, affected_id) AS (
    SELECT feeder, fed, 1 FROM feeds WHERE NOT feeder_active
    UNION
    SELECT DISTINCT reached.tombstoned_id, fed, reached.hops + 1
    FROM reached JOIN feeds ON feeder = reached.affected_id
    ANTI JOIN recurring.reached AS known ON known.tombstoned_id = reached.tombstoned_id AND known.affected_id = fed
)
SELECT * FROM reached
"""

COLUMN_LINEAGE = f"""
WITH RECURSIVE {SPECS}, flows AS (
    SELECT *, coalesce(input_table, source_details['path']) AS input FROM specs
    WHERE active AND bronze_table IS NOT NULL AND silver_table IS NOT NULL
), mapped AS (
    SELECT DISTINCT bronze_table, rule ->> 'name' AS name, silver_table, rule ->> 'target' AS target
    FROM (SELECT *, unnest(rules) AS rule FROM flows) WHERE name IS NOT NULL AND target IS NOT NULL
), links (from_table, from_column, to_table, to_column) AS (
    SELECT * FROM mapped
    UNION SELECT input, name, bronze_table, name FROM (SELECT *, unnest(select_columns) AS name FROM flows)
          WHERE landing <> 'external' AND name IS NOT NULL
    UNION SELECT input, NULL, bronze_table, NULL FROM flows
          WHERE landing <> 'external' AND coalesce(len(select_columns), 0) = 0
), chains AS (
    SELECT silver_table, target, silver_table AS input, target AS name, [[silver_table, target]] AS passed FROM mapped
    UNION
    SELECT silver_table, target, from_table, coalesce(from_column, name),
           list_append(passed, [from_table, coalesce(from_column, name)])
    FROM chains JOIN links ON to_table = input AND coalesce(to_column, name) = name
    WHERE NOT list_contains(passed, [from_table, coalesce(from_column, name)])
)
SELECT silver_table, target AS silver_column, input AS origin_input, name AS origin_column,
       min(len(passed))::int - 1 AS hops
FROM chains ANTI JOIN links ON to_table = input AND coalesce(to_column, name) = name
GROUP BY ALL
"""
