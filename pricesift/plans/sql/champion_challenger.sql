WITH judged AS {{_judged}}, compared AS (
    SELECT rival.model_name, count(*) AS shared_rows,
           2 * count(*) FILTER (best.predicted AND actual) / greatest(sum(best.predicted::INT + actual::INT), 1)
               AS champion_f1,
           2 * count(*) FILTER (rival.predicted AND actual) / greatest(sum(rival.predicted::INT + actual::INT), 1)
               AS challenger_f1,
           count(*) FILTER (best.predicted <> rival.predicted) AS disagreements
    FROM judged AS best JOIN judged AS rival USING (row_id, actual)
    WHERE best.model_name = 'best'
    GROUP BY rival.model_name
)
SELECT model_name, coalesce(shared_rows, 0) AS shared_rows, champion_f1, challenger_f1,
       coalesce(disagreements, 0) AS disagreements,
       coalesce(challenger_f1 > champion_f1, 'best' NOT IN (SELECT model_name FROM candidate_scores)) AS promote
FROM (SELECT DISTINCT model_name FROM candidate_scores WHERE model_name <> 'best')
LEFT JOIN compared USING (model_name)
