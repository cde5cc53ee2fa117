-- include: _ticks
, hours AS (
    SELECT date_trunc('hour', event_timestamp) AS hour, count(*) AS tick_count FROM market GROUP BY ALL
), states AS (
    SELECT h.hour, m.symbol,
        last(market_cap ORDER BY event_timestamp, record_id) FILTER (market_cap IS NOT NULL AND NOT isnan(market_cap)) AS market_cap,
        last(volume ORDER BY event_timestamp, record_id) FILTER (volume IS NOT NULL AND NOT isnan(volume)) AS volume,
        last(price_change_24h ORDER BY event_timestamp, record_id)
            FILTER (price_change_24h IS NOT NULL AND NOT isnan(price_change_24h)) AS change
    FROM hours h JOIN market m ON m.event_timestamp < h.hour + INTERVAL 1 HOUR GROUP BY ALL
)
SELECT hour, coalesce(sum(market_cap), 0) AS total_market_cap, coalesce(sum(volume), 0) AS total_volume,
       avg(change) AS avg_change_24h, count(*) AS symbol_count, any_value(tick_count) AS tick_count
FROM states JOIN hours USING (hour) GROUP BY hour
