SELECT (row_number() OVER (ORDER BY top3_accuracy DESC, model_name))::INT AS place, *
FROM (
    SELECT model_name, top3_accuracy, params, log_id, line_no, count(*) OVER (PARTITION BY model_name) AS results
    FROM {{tuning_result_blocks}}
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY top3_accuracy DESC, log_id, line_no) = 1
)
QUALIFY place <= 10
