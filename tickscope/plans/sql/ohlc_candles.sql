-- include: _ticks
, hourly AS (
    SELECT *, (floor(epoch_us(event_timestamp) / 3600000000) * 3600000000)::BIGINT AS start_us FROM market
)
SELECT symbol, make_timestamp(start_us) AS candle_start, make_timestamp(start_us + 3600000000) AS candle_end,
       first(price ORDER BY event_timestamp, record_id) AS open,
       max(price) FILTER (WHERE NOT isnan(price)) AS high,
       min(price) FILTER (WHERE NOT isnan(price)) AS low,
       last(price ORDER BY event_timestamp, record_id) AS close,
       last(volume ORDER BY event_timestamp, record_id) AS volume,
       count(*) AS tick_count
FROM hourly GROUP BY symbol, start_us
