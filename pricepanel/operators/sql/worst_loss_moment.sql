SELECT exchange_id, base_asset, change_24h, min_time AS low_time FROM scoped_summary
WHERE change_24h = (SELECT min(change_24h) FROM scoped_summary)
