SELECT d.* FROM daily d
WHERE EXISTS (SELECT 1 FROM portfolio_pairs p WHERE p.exchange_id = d.exchange_id AND p.base_asset = d.base_asset)
