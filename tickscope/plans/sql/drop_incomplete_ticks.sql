-- include: _ticks
SELECT record_id, broker_time, id, symbol, price, market_cap, volume, price_change_24h, last_updated, "timestamp", source FROM clean
