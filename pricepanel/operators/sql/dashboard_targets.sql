SELECT dashboard_id, exchange_id, base_asset, current_price AS price
FROM dashboard_summary WHERE current_price > price_target
