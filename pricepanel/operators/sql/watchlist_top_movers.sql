SELECT watchlist_id, side, exchange_id || ' - ' || base_asset AS instrument, change_24h
FROM (SELECT *, max(change_24h) OVER (PARTITION BY watchlist_id) AS hi,
                min(change_24h) OVER (PARTITION BY watchlist_id) AS lo FROM watchlist_summary) x,
     (VALUES ('gainer'), ('loser')) sides(side)
WHERE (side = 'gainer' AND change_24h = hi) OR (side = 'loser' AND change_24h = lo)
