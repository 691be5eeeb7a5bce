SELECT exchange_id, base_asset, min_price, max_price, ratio * 100 AS swing_pct, min_time AS low_time
FROM (SELECT *, (CAST(max_price AS DOUBLE) - CAST(min_price AS DOUBLE)) / NULLIF(CAST(min_price AS DOUBLE), 0) AS ratio
      FROM scoped_summary) r
WHERE ratio = (SELECT max((CAST(max_price AS DOUBLE) - CAST(min_price AS DOUBLE)) / NULLIF(CAST(min_price AS DOUBLE), 0))
               FROM scoped_summary)
