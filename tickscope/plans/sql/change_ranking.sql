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
SELECT CAST(row_number() OVER (ORDER BY price_change_24h ASC NULLS LAST, symbol COLLATE "C") AS INTEGER) AS position, symbol, price_change_24h, price FROM snapshot
