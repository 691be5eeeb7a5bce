SELECT exchange_id, base_asset FROM portfolio_pairs
