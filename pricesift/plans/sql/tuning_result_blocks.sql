WITH lines AS (SELECT DISTINCT * FROM tuning_log_lines)
SELECT head.log_id, head.line_no,
       regexp_extract(head.line, '✅ Model: (\w+), Params: (\{.*\})$', 1) AS model_name,
       regexp_extract(head.line, '✅ Model: (\w+), Params: (\{.*\})$', 2) AS params,
       try_cast(split_part(top3.line, ': ', 2) AS DOUBLE) AS top3_accuracy,
       try_cast(split_part(plain.line, ': ', 2) AS DOUBLE) AS accuracy,
       try_cast(split_part(f1.line, ': ', 2) AS DOUBLE) AS f1_score
FROM lines AS head
JOIN lines AS top3 ON top3.log_id = head.log_id AND top3.line_no = head.line_no + 1
JOIN lines AS plain ON plain.log_id = head.log_id AND plain.line_no = head.line_no + 2
JOIN lines AS f1 ON f1.log_id = head.log_id AND f1.line_no = head.line_no + 3
WHERE model_name <> ''
  AND regexp_full_match(top3.line, '▶ Top-3 Accuracy: (\d+\.?\d*|\.\d+)')
  AND regexp_full_match(plain.line, '▶ Accuracy: (\d+\.?\d*|\.\d+)')
  AND regexp_full_match(f1.line, '▶ F1 Score: (\d+\.?\d*|\.\d+)')
