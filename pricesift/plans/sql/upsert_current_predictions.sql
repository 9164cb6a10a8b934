SELECT raw_data_id, run_id, price_user, predicted_price, score, top_candidates,
       count(DISTINCT run_id) OVER (PARTITION BY raw_data_id) AS runs_seen
FROM {{load_prediction_files}}
QUALIFY row_number() OVER (PARTITION BY raw_data_id ORDER BY run_id DESC, line_no DESC) = 1
