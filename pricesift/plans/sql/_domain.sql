-- The domain of a url.
SELECT nullif(regexp_replace(lower(split_part(split_part(
    regexp_extract({{argument}}, '^[A-Za-z]+://([^/?#]*)', 1), '@', -1), ':', 1)), '^www\.', ''), '')
