SELECT row_id, domain,
       (dense_rank() OVER (ORDER BY domain) - 1)::INT AS shop_index,
       (count(DISTINCT domain) OVER ())::INT AS shop_count
FROM (SELECT row_id, coalesce(domain, '') AS domain FROM training_rows LEFT JOIN shops ON shops.id = shop_id)
