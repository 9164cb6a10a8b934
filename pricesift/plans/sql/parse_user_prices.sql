SELECT id, price_user, {{_price price_user}} AS price_clean
FROM raw_data
