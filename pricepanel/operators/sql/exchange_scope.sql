SELECT exchange_id FROM summary WHERE exchange_id = 'KESTREL'
