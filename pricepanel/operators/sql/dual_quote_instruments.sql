SELECT ingested_at AS snapshot_at, exchange_id, base_asset,
       array_to_string(list_sort(list_distinct(list(quote_asset))), ',') AS quote_assets,
       count(*) AS n_rows, min(price) AS min_price, max(price) AS max_price,
       (CAST(max(price) AS DOUBLE) - CAST(min(price) AS DOUBLE)) / NULLIF(CAST(min(price) AS DOUBLE), 0) * 100 AS gap_pct
FROM quote_history
WHERE exchange_id IS NOT NULL AND base_asset IS NOT NULL
GROUP BY ingested_at, exchange_id, base_asset
HAVING count(DISTINCT quote_asset) > 1
