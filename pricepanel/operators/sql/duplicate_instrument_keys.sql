SELECT g.ingested_at AS snapshot_at, g.exchange_id, g.base_asset, g.n_rows, g.n_quote_assets,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM quote_history d
                              WHERE d.ingested_at = g.ingested_at AND d.exchange_id = g.exchange_id
                                AND d.base_asset = g.base_asset)) AS n_distinct_rows
FROM (SELECT ingested_at, exchange_id, base_asset, count(*) AS n_rows, count(DISTINCT quote_asset) AS n_quote_assets
      FROM quote_history WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL
      GROUP BY ingested_at, exchange_id, base_asset HAVING count(*) > 1) g
