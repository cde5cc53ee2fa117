-- include: _features
SELECT CAST(row_number() OVER (ORDER BY event_timestamp, symbol COLLATE "C", window_start) AS INTEGER) AS position, symbol, event_timestamp, price
FROM features ORDER BY event_timestamp, symbol COLLATE "C", window_start LIMIT 1000
