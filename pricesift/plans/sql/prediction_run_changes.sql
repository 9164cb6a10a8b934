WITH runs AS (
    SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS age FROM prediction_lines GROUP BY run_id
), records AS (
    SELECT *, coalesce(abs(predicted_price - price_user) < 0.01::DOUBLE, false) AS hit
    FROM {{load_prediction_files}} JOIN runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id, raw_data_id ORDER BY line_no DESC) = 1
)
SELECT raw_data_id, older.predicted_price AS old_price, newer.predicted_price AS new_price,
       CASE WHEN older.hit IS NULL THEN 'added' WHEN newer.hit IS NULL THEN 'dropped'
            WHEN older.hit AND newer.hit THEN 'still_hit' WHEN older.hit THEN 'broken'
            WHEN newer.hit THEN 'fixed' ELSE 'still_miss' END AS outcome
FROM (SELECT * FROM records WHERE age = 2) AS older
FULL JOIN (SELECT * FROM records WHERE age = 1) AS newer USING (raw_data_id)
