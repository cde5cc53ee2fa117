-- include: _features
SELECT a.symbol, a.event_timestamp, a.price, b.price AS next_price,
       CAST(coalesce(b.price > a.price AND NOT isnan(a.price) AND NOT isnan(b.price), false) AS INTEGER) AS label
FROM features a JOIN features b ON a.symbol = b.symbol AND b.event_timestamp = a.event_timestamp + INTERVAL 1 MINUTE
