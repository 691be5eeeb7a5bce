SELECT s.* FROM summary s
WHERE EXISTS (SELECT 1 FROM portfolio_pairs p WHERE p.exchange_id = s.exchange_id AND p.base_asset = s.base_asset)
