SELECT w.watchlist_id,
       (SELECT avg(CAST(d.change_1h AS DOUBLE)) FROM daily d
        JOIN (SELECT DISTINCT exchange_id, base_asset FROM watchlist_summary ws WHERE ws.watchlist_id = w.watchlist_id) p
          ON d.exchange_id = p.exchange_id AND d.base_asset = p.base_asset
        WHERE d.price_time = (SELECT min(x.min_time) FROM watchlist_summary x
                              WHERE x.watchlist_id = w.watchlist_id
                                AND x.change_24h = (SELECT min(y.change_24h) FROM watchlist_summary y
                                                    WHERE y.watchlist_id = w.watchlist_id))) AS avg_change_1h
FROM (SELECT DISTINCT watchlist_id FROM watchlist_entries) w
