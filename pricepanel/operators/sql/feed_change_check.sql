-- Supplied 24-hour changes against the price of the earliest snapshot 23:58 to 24:02 before.
WITH times AS (SELECT DISTINCT ingested_at AS t FROM quote_history),
base AS (SELECT a.t, min(b.t) AS b FROM times a
         JOIN times b ON b.t BETWEEN a.t - INTERVAL 1442 MINUTE AND a.t - INTERVAL 1438 MINUTE GROUP BY a.t),
prices AS (SELECT exchange_id, base_asset, ingested_at AS t, any_value(price)::DOUBLE AS p FROM quote_history
           WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL
           GROUP BY ALL HAVING count(DISTINCT price) = 1 AND any_value(price) <> 0),
changes AS (SELECT exchange_id, base_asset, ingested_at AS t, any_value(change_24h)::DOUBLE AS c FROM quote_history
            GROUP BY ALL HAVING count(DISTINCT change_24h) = 1)
SELECT n.exchange_id, count(*) AS n_compared, avg(abs(c - (n.p - o.p) * 100 / o.p)) AS mean_gap,
       max(abs(c - (n.p - o.p) * 100 / o.p)) AS max_gap
FROM prices n JOIN changes USING (exchange_id, base_asset, t) JOIN base USING (t)
JOIN prices o ON o.exchange_id = n.exchange_id AND o.base_asset = n.base_asset AND o.t = base.b
GROUP BY n.exchange_id
