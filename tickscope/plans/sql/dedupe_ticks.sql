-- include: _ticks
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, last_updated ORDER BY record_id) AS r FROM clean WHERE last_updated IS NOT NULL
)
SELECT record_id, broker_time, id, symbol, price, market_cap, volume, price_change_24h, last_updated, "timestamp", source FROM ranked WHERE r = 1
UNION ALL
SELECT record_id, broker_time, id, symbol, price, market_cap, volume, price_change_24h, last_updated, "timestamp", source FROM clean WHERE last_updated IS NULL
