SELECT row_id, value_clean, depth, css_len, has_currency,
       regexp_matches(upper(tag), '(^|[^\p{L}\p{N}_])[A-Z]{3}($|[^\p{L}\p{N}_])')::INT AS currency_code_len3,
       least(length(printf('%.0f', floor(abs(raw)))), 20)::INT AS digits_count,
       regexp_matches(tag, symbol || '[\s\p{Z}]*\p{Nd}')::INT AS has_symbol_left,
       regexp_matches(tag, '\p{Nd}[\s\p{Z}]*' || symbol)::INT AS has_symbol_right,
       contains(raw::VARCHAR, '.')::INT AS has_decimal_separator,
       (raw = floor(raw))::INT AS is_integer,
       (lower(tag) IN ('span', 'price'))::INT AS tag_span_price,
       (raw < 0.1 OR raw > 2000000000)::INT AS outlier_flag
FROM {{basic_features}}
JOIN (
    SELECT row_id, value_clean AS raw, coalesce(tag, '') AS tag, '[€$£¥₫₡₹₽₴₺₦₱₲₵₭₮₩₪₸]' AS symbol FROM training_rows
) USING (row_id)
