-- Summary rows of every watchlist's scope, tagged with the watchlist.
SELECT p.watchlist_id, s.*
FROM (SELECT DISTINCT watchlist_id, exchange_id, base_asset FROM watchlist_entries) p
JOIN summary s ON s.exchange_id = p.exchange_id AND s.base_asset = p.base_asset
