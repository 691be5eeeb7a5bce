-- Summary rows of every dashboard's scope, with the dashboard's settings.
SELECT b.dashboard_id, b.drop_threshold, b.price_target, s.*
FROM dashboards b
JOIN (SELECT DISTINCT watchlist_id, exchange_id, base_asset FROM watchlist_entries) p
  ON b.scope_kind = 'portfolio' AND p.watchlist_id = b.watchlist_id
JOIN summary s ON s.exchange_id = p.exchange_id AND s.base_asset = p.base_asset
UNION ALL
SELECT b.dashboard_id, b.drop_threshold, b.price_target, s.*
FROM dashboards b JOIN summary s ON b.scope_kind = 'exchange' AND s.exchange_id = b.exchange_id
