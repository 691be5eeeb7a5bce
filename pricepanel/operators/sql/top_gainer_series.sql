SELECT d.exchange_id || ' - ' || d.base_asset AS instrument, d.price, d.price_time FROM scoped_daily d
WHERE EXISTS (SELECT 1 FROM scoped_summary s WHERE s.exchange_id = d.exchange_id AND s.base_asset = d.base_asset
              AND s.change_24h = (SELECT max(change_24h) FROM scoped_summary))
