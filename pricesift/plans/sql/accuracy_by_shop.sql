SELECT coalesce(host, '') AS domain, (SELECT min(id) FROM shops WHERE shops.domain = host) AS shop_id,
       count(*) AS records,
       count(*) FILTER (error < 0.01::DOUBLE) AS top1_hits,
       count(*) FILTER (true IN [abs(entry.value - price_user) < 0.01::DOUBLE FOR entry IN top_candidates[:3]])
           AS top3_hits,
       top1_hits / records AS accuracy_at_1, avg(error) AS mae
FROM (SELECT *, {{_domain url}} AS host FROM {{_newest_records}})
WHERE error IS NOT NULL
GROUP BY host
