-- Every finite score of a training row, as a verdict beside the row's label.
SELECT DISTINCT row_id, model_name, proba, proba > 0.5 AS predicted, match_with_user = 1 AS actual
FROM candidate_scores JOIN training_rows USING (row_id)
WHERE isfinite(proba)
