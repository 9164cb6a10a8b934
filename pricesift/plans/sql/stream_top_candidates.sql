SELECT model_name, raw_data_id, list(row_id ORDER BY place) AS top_row_ids,
       min_by(value_clean, place) AS predicted_price, min_by(proba, place) AS best_proba
FROM {{_ranked}}
WHERE place <= 3
GROUP BY model_name, raw_data_id
