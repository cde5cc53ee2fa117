-- include: _ticks
SELECT symbol, last(price ORDER BY event_timestamp, record_id) AS price,
       last(price_change_24h ORDER BY event_timestamp, record_id) AS price_change_24h, count(*) AS tick_count
FROM market GROUP BY symbol
