-- Pairs of the first portfolio dashboard's watchlist that the summary holds.
SELECT DISTINCT w.exchange_id, w.base_asset
FROM watchlist_entries w
WHERE w.watchlist_id = (SELECT watchlist_id FROM dashboards WHERE scope_kind = 'portfolio'
                        ORDER BY dashboard_id LIMIT 1)
  AND EXISTS (SELECT 1 FROM summary s WHERE s.exchange_id = w.exchange_id AND s.base_asset = w.base_asset)
