-- include: _ticks
, f AS (SELECT symbol, first(price ORDER BY event_timestamp, record_id) AS first_price FROM market GROUP BY symbol)
SELECT m.record_id, m.symbol, m.event_timestamp, m.price,
       CASE WHEN isnan(f.first_price) OR f.first_price <= 0 THEN 0.0 ELSE (m.price - f.first_price) / f.first_price * 100 END AS norm_price
FROM market m JOIN f USING (symbol)
