"""Independent DuckDB SQL reference query for a stored model's tree nodes, used by the tests for comparison."""

from wardsight.plans.preparation_sql import CASE_CELLS_SQL

STORED_MODEL_NODES_SQL = f"""
WITH nodes AS (
    SELECT tests[1:depth] AS path, min(rule_id) AS rule_id, depth::INT AS depth,
           sum(weight) FILTER (depth = len(tests)) AS leaf_weight
    FROM (SELECT *, unnest(range(len(tests) + 1)) AS depth FROM risk_rules) GROUP BY path, depth
),
reaching AS (
    SELECT rule_id, depth, had_resistance
    FROM (SELECT rule_id, depth, unnest(path, recursive := true) FROM nodes) JOIN ({CASE_CELLS_SQL}) USING (feature)
    WHERE coalesce(input_value > above, true) AND coalesce(input_value <= upto, true)
    GROUP BY rule_id, depth, row_id, had_resistance HAVING count(*) = depth
    UNION ALL
    SELECT (SELECT min(rule_id) FROM risk_rules), 0, had_resistance FROM training_set
),
counts AS (
    SELECT rule_id, depth, count(had_resistance) AS row_count, count(*) FILTER (had_resistance = 1) AS resistant_count,
           avg(had_resistance) AS share
    FROM nodes LEFT JOIN reaching USING (rule_id, depth) GROUP BY rule_id, depth
)
SELECT node.rule_id, node.depth, parent.rule_id AS parent_rule_id, node.path[-1].feature AS feature,
       node.path[-1].above AS above, node.path[-1].upto AS upto, node.leaf_weight, row_count, resistant_count,
       2 * share * (1 - share) AS gini, CASE WHEN share > 0.5 THEN 'R' WHEN share <= 0.5 THEN 'S' END AS node_class
FROM nodes node JOIN counts USING (rule_id, depth)
LEFT JOIN nodes parent ON parent.depth = node.depth - 1 AND parent.path IS NOT DISTINCT FROM node.path[1:node.depth - 1]
"""
