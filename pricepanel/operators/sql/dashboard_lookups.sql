SELECT b.dashboard_id, s.exchange_id, s.base_asset, s.current_price, s.price_time, s.change_1h, s.change_24h,
       s.min_price, s.min_time, s.max_price, s.max_time
FROM dashboards b JOIN summary s ON s.exchange_id = b.exchange_id AND s.base_asset = b.lookup_asset
WHERE b.scope_kind = 'exchange' AND b.lookup_asset IS NOT NULL
