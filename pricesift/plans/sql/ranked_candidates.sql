SELECT model_name, raw_data_id, place::INT AS place, row_id, value_clean, proba, source, tag, depth
FROM {{_ranked}}
WHERE place <= 5
