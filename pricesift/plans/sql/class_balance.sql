SELECT match_with_user, count(*) AS row_count, count(DISTINCT raw_data_id) AS page_count,
       count(*) / (SELECT count(*) FROM training_rows) AS row_share,
       (SELECT count(DISTINCT raw_data_id) FROM training_rows) AS total_pages
FROM training_rows
GROUP BY match_with_user
