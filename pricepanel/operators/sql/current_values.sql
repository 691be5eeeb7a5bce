SELECT exchange_id || ' - ' || base_asset AS instrument, current_price AS price FROM scoped_summary
