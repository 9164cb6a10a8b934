WITH judged AS (
    SELECT *, max(f1_score) OVER (ORDER BY logged_at, entry_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS incumbent_f1,
           f1_score IS NOT NULL AND coalesce(incumbent_f1 < f1_score, true) AS promoted
    FROM (SELECT * REPLACE (CASE WHEN isfinite(f1_score) THEN f1_score END AS f1_score) FROM training_runs)
)
SELECT entry_no, f1_score, incumbent_f1, promoted,
       last_value(CASE WHEN promoted THEN model_path END IGNORE NULLS) OVER log AS best_model_path,
       lead(entry_no) OVER log IS NULL AS is_latest
FROM judged
WINDOW log AS (ORDER BY logged_at, entry_no)
