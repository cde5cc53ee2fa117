-- include: _ticks
, s AS (SELECT DISTINCT symbol FROM market)
SELECT CAST(row_number() OVER (ORDER BY symbol COLLATE "C") AS INTEGER) AS position, symbol,
       row_number() OVER (ORDER BY symbol COLLATE "C") <= 2 AS is_default FROM s
