-- The window of a reading holds the same path's readings on all other pages of the shop.
WITH captured AS (
    SELECT id, coalesce({{_domain url}}, '') AS domain, {{_price price_user}} AS price FROM raw_data
), readings AS (
    SELECT id, json_path, min(number) AS reading
    FROM {{_json_leaves}}
    WHERE isfinite(number)
    GROUP BY id, json_path
    HAVING min(number) = max(number)
), judged AS (
    SELECT id, json_path, reading, count(*) FILTER (abs(reading - price) < 0.01) OVER peers AS agreeing_pages,
           count(price) OVER peers AS tested_pages
    FROM readings JOIN captured USING (id)
    WHERE domain <> ''
    WINDOW peers AS (
        PARTITION BY domain, json_path ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
), best AS (
    SELECT *
    FROM (SELECT *, (agreeing_pages + 1) / (tested_pages + 2) AS trust FROM judged)
    WHERE trust > 0.5
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY trust DESC, json_path) = 1
)
SELECT id, domain, json_path, agreeing_pages, tested_pages, trust, reading AS predicted_price, price AS price_user,
       abs(reading - price) < 0.01 AS is_hit
FROM captured LEFT JOIN best USING (id)
