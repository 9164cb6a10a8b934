SELECT id, domain, (SELECT min(shops.id) FROM shops WHERE shops.domain = page.domain) AS shop_id
FROM (SELECT id, {{_domain url}} AS domain FROM raw_data) AS page
