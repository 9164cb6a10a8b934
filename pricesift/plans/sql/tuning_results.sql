WITH plain AS (
    SELECT *, regexp_extract_all(params, pair) AS pairs
    FROM (
        SELECT *, $$'[^']*'\s*:\s*('[^']*'|-?(\d+\.?\d*|\.\d+)(e[-+]?\d+)?|None|True|False|\([\d, ]*\)|\[[\d, ]*\])$$
            AS pair
        FROM {{tuning_result_blocks}}
    )
    WHERE regexp_full_match(params, '\{\s*(' || pair || '(\s*,\s*' || pair || ')*)?\s*\}')
), printed AS (
    SELECT *, {{_param activation}} AS activation, {{_param alpha}} AS alpha,
           {{_param hidden_layer_sizes}} AS layers, {{_param learning_rate_init}} AS rate,
           {{_param max_iter}} AS max_iter, {{_param solver}} AS solver
    FROM plain
)
SELECT log_id, line_no, model_name, top3_accuracy, accuracy, f1_score,
       CASE WHEN activation LIKE $$'%$$ THEN activation[2:-2] ELSE '' END AS activation,
       coalesce(try_cast(alpha AS DOUBLE), 0) AS alpha,
       CASE WHEN layers[1] IN ('(', '[') THEN regexp_replace(replace(layers, ' ', ''), ',(\d)', ', \1', 'g') ELSE '' END
           AS hidden_layer_sizes,
       coalesce(try_cast(rate AS DOUBLE), 0) AS learning_rate_init,
       CASE WHEN regexp_full_match(max_iter, '-?\d+') THEN max_iter::BIGINT ELSE 0 END AS max_iter,
       CASE WHEN solver LIKE $$'%$$ THEN solver[2:-2] ELSE '' END AS solver
FROM printed
