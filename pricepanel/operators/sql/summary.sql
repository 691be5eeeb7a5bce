-- Summary over the daily relation: current rows at the newest price time,
-- with the low and high of non-null prices and the earliest time of each.
SELECT cur.exchange_id, cur.base_asset, cur.price AS current_price, cur.price_time,
       cur.change_1h, cur.change_24h,
       ext.mn AS min_price,
       (SELECT min(d2.price_time) FROM daily d2 WHERE d2.exchange_id = cur.exchange_id
          AND d2.base_asset = cur.base_asset AND d2.price = ext.mn) AS min_time,
       ext.mx AS max_price,
       (SELECT min(d3.price_time) FROM daily d3 WHERE d3.exchange_id = cur.exchange_id
          AND d3.base_asset = cur.base_asset AND d3.price = ext.mx) AS max_time
FROM daily cur
JOIN (SELECT exchange_id, base_asset, min(price) AS mn, max(price) AS mx
      FROM daily WHERE price IS NOT NULL GROUP BY exchange_id, base_asset) ext
  ON ext.exchange_id = cur.exchange_id AND ext.base_asset = cur.base_asset
WHERE cur.price_time = (SELECT max(price_time) FROM daily)
