-- The inbox payloads that are strict JSON. DuckDB's parser also takes NaN and trailing commas.
WITH parseable AS MATERIALIZED (
    SELECT DISTINCT payload
    FROM inbox_events
    WHERE json_valid(payload)
      AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                             '(?i)nan|inf|,\s*[\]}]')
)
SELECT payload
FROM parseable, json_tree(payload) AS node
GROUP BY payload
HAVING count(*) = count(DISTINCT (node.parent, node.key))
