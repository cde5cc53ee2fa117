-- include: _ticks
, snapshot AS (
    SELECT symbol,
        last(price ORDER BY event_timestamp, record_id) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS price,
        last(market_cap ORDER BY event_timestamp, record_id) FILTER (WHERE market_cap IS NOT NULL AND NOT isnan(market_cap)) AS market_cap,
        last(volume ORDER BY event_timestamp, record_id) FILTER (WHERE volume IS NOT NULL AND NOT isnan(volume)) AS volume,
        last(price_change_24h ORDER BY event_timestamp, record_id) FILTER (WHERE price_change_24h IS NOT NULL AND NOT isnan(price_change_24h)) AS price_change_24h,
        last(last_updated ORDER BY event_timestamp, record_id) FILTER (WHERE last_updated IS NOT NULL) AS last_updated,
        max(event_timestamp) AS latest_event_timestamp,
        count(*) AS ticks
    FROM market GROUP BY symbol
)
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_timestamp DESC, record_id DESC) AS r FROM market
), spark AS (
    SELECT symbol, list(price ORDER BY event_timestamp, record_id) AS price_trend, list(volume ORDER BY event_timestamp, record_id) AS volume_trend
    FROM ranked WHERE r <= 60 GROUP BY symbol
)
SELECT s.symbol, s.price, s.price_change_24h, s.volume, k.price_trend, k.volume_trend FROM snapshot s LEFT JOIN spark k USING (symbol)
