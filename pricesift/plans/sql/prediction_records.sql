SELECT model_name, raw_data_id, page_price AS price_user,
       min_by(value_clean, place) AS predicted_price,
       printf('%.3f', min_by(proba, place))::DOUBLE AS score,
       list({'value': printf('%.2f', value_clean)::DOUBLE, 'proba': printf('%.3f', proba)::DOUBLE} ORDER BY place)
           AS top_candidates,
       bool_or(abs(value_clean - page_price) < 0.01::DOUBLE) AS is_hit
FROM {{_ranked}}
WHERE place <= 3 AND isfinite(page_price)
GROUP BY model_name, raw_data_id, page_price
