SELECT model_name, match_rule, k, count(DISTINCT raw_data_id) AS page_count,
       count(DISTINCT raw_data_id) FILTER (is_match AND place <= k) AS hits,
       hits / page_count AS accuracy
FROM (
    SELECT *, {{_is_match page_price}} AS is_match, unnest([1, 3, 5]) AS k
    FROM (SELECT *, unnest(['exact', 'strict', 'close']) AS match_rule FROM {{_ranked}})
)
GROUP BY model_name, match_rule, k
