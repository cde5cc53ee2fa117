-- include: _ticks
SELECT row_number() OVER (ORDER BY event_timestamp, symbol COLLATE "C", record_id) AS position, record_id, symbol, event_timestamp, price FROM market
