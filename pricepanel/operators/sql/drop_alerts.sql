SELECT exchange_id, base_asset,
       CASE WHEN change_1h < -5 THEN CAST(change_1h AS VARCHAR) ELSE '-' END AS drop_1h,
       CASE WHEN change_24h < -5 THEN CAST(change_24h AS VARCHAR) ELSE '-' END AS drop_24h
FROM scoped_summary WHERE change_1h <= -5 OR change_24h <= -5
