SELECT *
FROM (
    SELECT id, url, price_user, {{_price price_user}} AS price_user_clean,
           date_trunc('millisecond', created_at) AS created_at,
           length(content_html)::INT AS html_len, len(product_options)::INT AS option_count
    FROM raw_data
)
WHERE price_user_clean IS NOT NULL
