-- Runs of alerting times per instrument: the time before a run's first one doesn't alert,
-- nor does the time after its last one.
SELECT f.exchange_id, f.base_asset, f.t AS started_at, max(m.t) AS ended_at, count(*) AS n_snapshots,
       min(m.c1) AS worst_change_1h, min(m.c24) AS worst_change_24h, min(m.p) AS low_price
FROM (SELECT *, lag(hit, 1, false) OVER (PARTITION BY exchange_id, base_asset ORDER BY t) AS hit_before FROM alert_times) f
JOIN alert_times m ON m.exchange_id = f.exchange_id AND m.base_asset = f.base_asset AND m.t >= f.t
WHERE f.hit AND NOT f.hit_before
  AND NOT EXISTS (SELECT 1 FROM alert_times x WHERE x.exchange_id = f.exchange_id AND x.base_asset = f.base_asset
                  AND x.t BETWEEN f.t AND m.t AND NOT x.hit)
GROUP BY f.exchange_id, f.base_asset, f.t
