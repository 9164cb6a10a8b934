SELECT id AS tracker_id, target_price,
       (SELECT count(DISTINCT url) FROM tracker_urls WHERE tracker_urls.tracker_id = id) AS url_count,
       count(price) AS checks, min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price,
       first(price ORDER BY checked_at DESC, price) AS latest_price, max(checked_at) AS latest_at,
       CASE WHEN isfinite(target_price) THEN latest_price <= target_price END AS at_target
FROM trackers
LEFT JOIN price_history ON price_history.tracker_id = id AND isfinite(price) AND checked_at IS NOT NULL
GROUP BY id, target_price
