SELECT d.* FROM daily d
WHERE d.exchange_id = 'KESTREL' AND EXISTS (SELECT 1 FROM summary s WHERE s.exchange_id = 'KESTREL')
