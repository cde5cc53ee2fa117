-- include: _features
, prev AS (
    SELECT symbol, window_start, event_timestamp, price,
           lag(price) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS prev_price FROM features
), ratio AS (
    SELECT *, CASE WHEN prev_price IS NOT NULL AND prev_price <> 0 AND NOT isnan(price) AND NOT isnan(prev_price)
                   THEN price / prev_price - 1 END AS price_change_ratio FROM prev
)
SELECT *, coalesce(abs(price_change_ratio) > 0.10, false) AS is_price_spike FROM ratio
