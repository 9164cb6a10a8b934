SELECT (row_number() OVER (ORDER BY top3_accuracy DESC, log_id, line_no))::INT AS place,
       log_id, line_no, top3_accuracy, accuracy, f1_score, hidden_layer_sizes, solver, learning_rate_init, max_iter
FROM {{_network_results}}
QUALIFY place <= 10
