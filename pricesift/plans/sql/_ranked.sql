-- Every scored training row with a finite value, placed within its model and page.
SELECT *, row_number() OVER page AS place, first(price_user) OVER page AS page_price
FROM training_rows
JOIN (
    SELECT DISTINCT row_id, model_name, CASE WHEN NOT isnan(proba) THEN proba ELSE 0 END AS proba FROM candidate_scores
) USING (row_id)
WHERE isfinite(value_clean)
WINDOW page AS (PARTITION BY model_name, raw_data_id ORDER BY proba DESC, row_id)
