WITH options AS (
    SELECT id, place, lower(coalesce(entry.name, '')) AS name, coalesce(entry.value, '') AS value
    FROM (SELECT id, unnest(product_options) AS entry, generate_subscripts(product_options, 1) AS place FROM raw_data)
    WHERE entry IS NOT NULL
)
SELECT id,
       max_by(value, place) FILTER (name = 'color') AS option_color,
       max_by(value, place) FILTER (name = 'farbe') AS option_farbe,
       max_by(value, place) FILTER (name = 'size') AS option_size,
       max_by(value, place) FILTER (name = 'material') AS option_material,
       coalesce(list(DISTINCT name ORDER BY name) FILTER (name NOT IN ('color', 'farbe', 'size', 'material')), [])
           AS other_names
FROM raw_data LEFT JOIN options USING (id)
GROUP BY id
