SELECT raw_data_id, count(DISTINCT price) AS price_count, min(price) AS min_price, max(price) AS max_price,
       count(*) AS row_count
FROM (SELECT raw_data_id, CASE WHEN NOT isnan(price_user) THEN price_user END AS price FROM training_rows)
GROUP BY raw_data_id
HAVING price_count > 1
