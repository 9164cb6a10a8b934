WITH entries AS (
    SELECT id, unnest(product_options) AS entry, generate_subscripts(product_options, 1) AS place FROM raw_data
), cells AS (
    SELECT id, 'option_' || lower(coalesce(entry.name, '')) AS column_name,
           arg_max(coalesce(entry.value, ''), place) AS option_value, dense_rank() OVER (ORDER BY column_name) AS number
    FROM entries
    WHERE entry IS NOT NULL
    GROUP BY id, column_name
)
SELECT id, coalesce(number, 0)::INT AS column_no, column_name, option_value
FROM raw_data LEFT JOIN cells USING (id)
