SELECT exchange_id, base_asset, current_price, price_time, change_1h, change_24h,
       min_price, min_time, max_price, max_time
FROM scoped_summary WHERE base_asset = (SELECT min(base_asset) FROM scoped_summary)
