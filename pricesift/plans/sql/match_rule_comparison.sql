SELECT source, match_rule, count(*) AS row_count,
       count(*) FILTER (is_match) AS matched_rows,
       count(DISTINCT raw_data_id) FILTER (is_match) AS matched_pages,
       count(*) FILTER (is_match::INT <> match_with_user) AS label_conflicts
FROM (
    SELECT *, {{_is_match price_user}} AS is_match
    FROM (SELECT *, unnest(['exact', 'strict', 'close']) AS match_rule FROM training_rows)
)
GROUP BY source, match_rule
