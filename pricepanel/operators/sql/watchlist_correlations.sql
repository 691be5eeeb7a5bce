-- Pearson's coefficient of the least hourly changes of every two instruments of a watchlist.
SELECT * FROM (WITH changes AS (SELECT exchange_id, base_asset, price_time AS t, min(change_1h)::DOUBLE AS c
                 FROM daily WHERE change_1h IS NOT NULL GROUP BY ALL),
held AS (SELECT DISTINCT watchlist_id, exchange_id, base_asset FROM watchlist_summary)
SELECT a.watchlist_id, a.exchange_id AS exchange_a, a.base_asset AS asset_a, b.exchange_id AS exchange_b,
       b.base_asset AS asset_b, count(*) AS n_times,
       CASE WHEN min(x.c) < max(x.c) AND min(y.c) < max(y.c) THEN corr(x.c, y.c) END AS correlation
FROM held a JOIN held b ON a.watchlist_id = b.watchlist_id
  AND (a.exchange_id < b.exchange_id OR (a.exchange_id = b.exchange_id AND a.base_asset < b.base_asset))
JOIN changes x ON x.exchange_id = a.exchange_id AND x.base_asset = a.base_asset
JOIN changes y ON y.exchange_id = b.exchange_id AND y.base_asset = b.base_asset AND y.t = x.t
GROUP BY ALL)
