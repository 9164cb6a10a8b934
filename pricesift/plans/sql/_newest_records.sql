-- The records of the newest prediction run.
SELECT *, abs(predicted_price - price_user) AS error
FROM {{load_prediction_files}}
WHERE run_id = (SELECT max(run_id) FROM prediction_lines)
