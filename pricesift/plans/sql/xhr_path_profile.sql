SELECT domain, json_path, value_type, count(*) AS leaf_count, count(DISTINCT id) AS page_count,
       count(DISTINCT id) FILTER (abs(number - price) < 0.01) AS matched_pages
FROM {{_json_leaves}}
JOIN (SELECT id, coalesce({{_domain url}}, '') AS domain, {{_price price_user}} AS price FROM raw_data) USING (id)
GROUP BY domain, json_path, value_type
