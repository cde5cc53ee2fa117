-- include: _ticks
SELECT record_id, symbol, "timestamp", event_timestamp FROM timed
