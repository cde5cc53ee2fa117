-- include: _ticks
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_timestamp DESC, record_id DESC) AS r FROM market
)
SELECT symbol, list(price ORDER BY event_timestamp, record_id) AS price_trend, list(volume ORDER BY event_timestamp, record_id) AS volume_trend
FROM ranked WHERE r <= 60 GROUP BY symbol
