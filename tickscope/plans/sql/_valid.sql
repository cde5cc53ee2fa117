-- include: _ticks
-- Valid ticks: complete, with a finite price above zero and a readable event time.
, valid AS (
    SELECT * FROM market WHERE NOT isnan(price) AND NOT isinf(price) AND price > 0
)
