SELECT exchange_id || ' - ' || base_asset AS instrument, change_24h FROM scoped_summary
WHERE change_24h = (SELECT max(change_24h) FROM scoped_summary)
