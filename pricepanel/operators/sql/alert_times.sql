-- Every time of an instrument, with whether any of its rows there is a drop alert.
SELECT exchange_id, base_asset, price_time AS t,
       coalesce(bool_or(coalesce(change_1h <= -5, false) OR coalesce(change_24h <= -5, false)), false) AS hit,
       min(change_1h) AS c1, min(change_24h) AS c24, min(price) AS p
FROM daily_all GROUP BY ALL
