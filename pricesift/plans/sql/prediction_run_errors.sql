SELECT run_id, count(*) AS records, avg(abs(error)) AS mae, avg(error * error) AS mse, sqrt(mse) AS rmse,
       CASE WHEN count(DISTINCT price_user) > 1 THEN 1 - sum(error * error) / sum(deviation * deviation) END AS r2,
       avg((abs(error) < 0.01::DOUBLE)::INT) AS accuracy_at_1
FROM (
    SELECT *, predicted_price - price_user AS error, price_user - avg(price_user) OVER (PARTITION BY run_id) AS deviation
    FROM {{load_prediction_files}}
    WHERE error IS NOT NULL
)
GROUP BY run_id
