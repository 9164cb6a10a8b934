SELECT row_id, value_clean, coalesce(depth, 0) AS depth, coalesce(css_len, 0) AS css_len, 0 AS has_currency,
       contains(source, ',')::INT AS contains_comma,
       contains(source, '.')::INT AS contains_dot,
       regexp_matches(source, 'sale|angebot|rabatt|deal|reduziert', 'i')::INT AS discount_word,
       regexp_matches(source, 'old|strike|durchgestrichen|uvp', 'i')::INT AS strike_word,
       (lower(tag) IS NOT DISTINCT FROM 'span')::INT AS tag_is_span,
       (lower(tag) IS NOT DISTINCT FROM 'div')::INT AS tag_is_div,
       (lower(tag) IS NOT DISTINCT FROM 'ins')::INT AS tag_is_ins,
       (lower(tag) IS NOT DISTINCT FROM 'del')::INT AS tag_is_del
FROM training_rows
WHERE isfinite(value_clean)
