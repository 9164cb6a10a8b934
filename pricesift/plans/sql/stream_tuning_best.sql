SELECT log_id, model_name, count(*) OVER (PARTITION BY log_id, model_name) AS results, line_no AS best_line_no,
       top3_accuracy, params
FROM {{tuning_result_blocks}}
QUALIFY row_number() OVER (PARTITION BY log_id, model_name ORDER BY top3_accuracy DESC, line_no) = 1
