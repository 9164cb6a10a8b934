-- The number in a price text. A foreign digit's value is its distance from the start of its run of digits.
SELECT CASE WHEN regexp_full_match(plain, '-?(\d+\.?\d*|\.\d+)') AND isfinite(try_cast(plain AS DOUBLE))
            THEN try_cast(plain AS DOUBLE) END
FROM (
    SELECT CASE WHEN kept NOT LIKE '%.%' THEN replace(kept, ',', '.')
                WHEN regexp_matches(kept, ',[^.]*$') THEN replace(replace(kept, '.', ''), ',', '.')
                ELSE replace(kept, ',', '') END AS plain
    FROM (
        SELECT array_to_string([
            CASE WHEN unicode(symbol) < 128 THEN symbol ELSE ((list_position(
                [regexp_matches(chr((unicode(symbol) - back)::INT), '\p{Nd}') FOR back IN range(1, 52)], false
            ) - 1) % 10)::VARCHAR END
            FOR symbol IN regexp_extract_all({{argument}}, '[\p{Nd},.-]')
        ], '') AS kept
    )
)
