WITH records AS (
    SELECT *, {{_json_integer raw_data_id}} AS raw_data_id,
           {{_json_text price_user}} AS price_text,
           {{_json_text predicted_price}} AS predicted_text,
           {{_json_text created_at}} AS time_text,
           CASE WHEN regexp_full_match(doc -> 'top_candidates', '\[(\[[-+.\deE]+,[-+.\deE]+\],?)*\]')
                THEN (doc -> 'top_candidates')::DOUBLE[][] END AS pairs
    FROM (SELECT *, try_cast(line AS JSON) AS doc FROM prediction_lines)
)
SELECT run_id, line_no, raw_data_id,
       {{_json_text url}} AS url,
       {{_json_text fingerprint}} AS fingerprint,
       coalesce({{_json_number price_user}}, {{_price price_text}}) AS price_user,
       CASE WHEN regexp_full_match(predicted_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?') THEN predicted_text::DOUBLE
            ELSE {{_json_number predicted_price}} END AS predicted_price,
       {{_json_number score}} AS score,
       [{'value': pair[1], 'proba': pair[2]} FOR pair IN pairs] AS top_candidates,
       CASE WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\dT[\d:.]+$') THEN try_cast(time_text || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_matches(time_text, '^\d{4}-\d\d-\d\dT') THEN try_cast(time_text AS TIMESTAMPTZ) END AS created_at
FROM records
WHERE raw_data_id IS NOT NULL
