-- For elements without comments, scripts and character references, whose texts are what stands between the tags.
WITH texts AS (
    SELECT outer_html, generate_subscripts(found, 1)::INT AS html_ord,
           regexp_replace(unnest(found), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS value_raw
    FROM (
        SELECT DISTINCT outer_html,
               [run FOR run IN regexp_split_to_array(outer_html, '<[^>]*>') IF regexp_matches(run, '\p{Nd}')] AS found
        FROM tracker_urls
    )
), prices AS (
    SELECT * FROM (SELECT *, {{_price value_raw}} AS value_clean FROM texts) WHERE value_clean IS NOT NULL
)
SELECT tracker_id, url, html_ord, value_raw, value_clean, latest_price, latest_at,
       CASE WHEN value_clean IS NULL THEN 'no_price' WHEN latest_price IS NULL THEN 'no_check'
            WHEN abs(value_clean - latest_price) < 0.01 THEN 'same' ELSE 'differs' END AS status
FROM tracker_urls
JOIN {{tracker_price_summary}} USING (tracker_id)
LEFT JOIN prices USING (outer_html)
