SELECT exchange_id, base_asset, min_price, max_price, ratio * 100 AS swing_pct, min_time AS low_time
FROM (SELECT *, max(ratio) OVER (PARTITION BY exchange_id) AS top
      FROM (SELECT *, (CAST(max_price AS DOUBLE) - CAST(min_price AS DOUBLE))
                       / NULLIF(CAST(min_price AS DOUBLE), 0) AS ratio
            FROM summary WHERE exchange_id IS NOT NULL) r) x
WHERE ratio = top
