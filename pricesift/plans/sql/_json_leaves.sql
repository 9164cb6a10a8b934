-- Of an object's members, only the last one with each key is followed.
WITH RECURSIVE nodes AS (
    SELECT id, '' AS path, xhrs::JSON AS node FROM raw_data WHERE json_valid(xhrs)
    UNION ALL
    SELECT id, path || coalesce('.' || keys[place], '[]'), children[place]
    FROM (
        SELECT *, generate_subscripts(children, 1) AS place
        FROM (SELECT *, json_keys(node) AS keys, json_extract(node, '$.*') || json_extract(node, '$[*]') AS children
              FROM nodes)
    )
    WHERE list_contains(keys[place + 1:], keys[place]) IS NOT TRUE
), leaves AS (
    SELECT id, regexp_replace(path, '^\.', '') AS json_path, node ->> '$' AS text,
           CASE json_type(node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                ELSE 'number' END AS value_type
    FROM nodes
    WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY')
)
SELECT *, CASE value_type WHEN 'number' THEN try_cast(text AS DOUBLE) WHEN 'string' THEN {{_price text}} END AS number
FROM leaves
