SELECT trackers.id AS tracker_id, name, target_price, url, selector, outer_html, price, checked_at
FROM trackers
JOIN tracker_urls ON tracker_urls.tracker_id = trackers.id
LEFT JOIN price_history ON price_history.tracker_id = trackers.id
