-- include: _ticks
, last_n AS (SELECT record_id, symbol, price, "timestamp" FROM parsed ORDER BY record_id DESC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY record_id) AS INTEGER) AS position, * FROM last_n
