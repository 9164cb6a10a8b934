SELECT run_id, count(*) AS records, count(error) AS evaluated, avg(error) AS mae,
       avg((error < 0.01::DOUBLE)::INT) AS accuracy_at_1,
       CASE WHEN count(top_candidates) > 0 THEN count(*) FILTER (first_hit <= 3) / count(*) END AS recall_at_3,
       CASE WHEN count(top_candidates) > 0 THEN count(*) FILTER (first_hit <= 5) / count(*) END AS recall_at_5
FROM (
    SELECT *, list_position(
        [abs(printf('%.2f', entry.value)::DOUBLE - price_user) < 0.01::DOUBLE FOR entry IN top_candidates], true
    ) AS first_hit
    FROM {{_newest_records}}
)
GROUP BY run_id
