SELECT dashboard_id, exchange_id, base_asset,
       CASE WHEN change_1h < drop_threshold THEN CAST(change_1h AS VARCHAR) ELSE '-' END AS drop_1h,
       CASE WHEN change_24h < drop_threshold THEN CAST(change_24h AS VARCHAR) ELSE '-' END AS drop_24h
FROM dashboard_summary WHERE change_1h <= drop_threshold OR change_24h <= drop_threshold
