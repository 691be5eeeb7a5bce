SELECT exchange_id, base_asset, current_price AS price FROM scoped_summary WHERE current_price > 30000
