SELECT exchange_id, price_time, sum(CAST(price AS DOUBLE)) AS total_price FROM daily
WHERE exchange_id IN (SELECT exchange_id FROM summary)
GROUP BY exchange_id, price_time
