SELECT s.* FROM summary s WHERE s.exchange_id = 'KESTREL'
