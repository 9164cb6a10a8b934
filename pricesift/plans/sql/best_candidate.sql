SELECT raw_data_id, min_by(row_id, place) AS row_id,
       printf('%.2f', min_by(value_clean, place))::DOUBLE AS predicted_price,
       min_by(proba, place) AS best_proba, count(place) AS candidates
FROM (SELECT DISTINCT raw_data_id FROM training_rows)
LEFT JOIN (SELECT * FROM {{_ranked}} WHERE model_name = 'best') USING (raw_data_id)
GROUP BY raw_data_id
