SELECT *, (row_number() OVER (PARTITION BY log_id ORDER BY top3_accuracy DESC, line_no))::INT AS place
FROM {{_network_results}}
QUALIFY place <= 20
