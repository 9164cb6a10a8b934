WITH judged AS (
    SELECT *, CASE WHEN regexp_full_match(line, '[\s\p{Z}]*') THEN 'blank'
                   WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                   WHEN {{_json_integer id}} IS NULL THEN 'bad_id'
                   ELSE 'ok' END AS status
    FROM (SELECT *, try_cast(line AS JSON) AS doc FROM export_lines)
), accepted AS (
    SELECT *, {{_json_text price_user}} AS price_text
    FROM (SELECT * REPLACE (CASE WHEN status = 'ok' THEN doc END AS doc) FROM judged)
)
SELECT export_id, line_no, status,
       {{_json_integer id}} AS id,
       {{_json_text url}} AS url,
       coalesce({{_json_number price_user}}, {{_price price_text}}) AS price_user_clean,
       epoch_ms({{_json_integer created_at}}) AT TIME ZONE 'UTC' AS created_at,
       length({{_json_text content_html}})::INT AS html_len,
       CASE WHEN json_type(doc, 'product_options') = 'ARRAY' THEN json_array_length(doc, 'product_options')::INT END
           AS option_count,
       CASE json_type(doc, 'xhrs') WHEN 'VARCHAR' THEN 'text' WHEN 'OBJECT' THEN 'nested' WHEN 'ARRAY' THEN 'nested' END
           AS xhrs_form
FROM accepted
