-- include: _ticks
SELECT count(*) AS message_count, count(DISTINCT symbol) AS symbol_count,
    (SELECT price FROM parsed ORDER BY record_id DESC LIMIT 1) AS last_price, avg(price_change_24h) AS avg_change_24h FROM parsed
