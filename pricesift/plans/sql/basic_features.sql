SELECT row_id, raw_data_id,
       least(greatest(value_clean, 0), 2147483647) AS value_clean,
       least(greatest(depth, 0), 50) AS depth,
       least(greatest(css_len, 0), 200) AS css_len,
       has_currency, match_with_user
FROM training_rows
WHERE isfinite(value_clean) AND depth IS NOT NULL AND css_len IS NOT NULL AND has_currency IS NOT NULL
