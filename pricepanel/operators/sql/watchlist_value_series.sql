SELECT p.watchlist_id, d.price_time, sum(CAST(d.price AS DOUBLE)) AS total_price
FROM (SELECT DISTINCT watchlist_id, exchange_id, base_asset FROM watchlist_summary) p
JOIN daily d ON d.exchange_id = p.exchange_id AND d.base_asset = p.base_asset
GROUP BY p.watchlist_id, d.price_time
