-- include: _ticks
, chosen AS (SELECT DISTINCT symbol FROM market ORDER BY symbol COLLATE "C" LIMIT 2)
SELECT record_id, symbol, event_timestamp, price, volume FROM market WHERE symbol IN (SELECT symbol FROM chosen)
