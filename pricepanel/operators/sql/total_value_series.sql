SELECT 'all_assets' AS series, sum(CAST(price AS DOUBLE)) AS total_price, price_time
FROM scoped_daily GROUP BY price_time
