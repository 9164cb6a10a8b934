SELECT id, export_id, line_no, url, price_user_clean, created_at,
       min(export_id) OVER (PARTITION BY id) AS first_export_id
FROM {{load_page_exports}}
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_id DESC, line_no DESC) = 1
