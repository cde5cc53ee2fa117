-- include: _features
SELECT * FROM features WHERE event_timestamp <= (SELECT max(event_timestamp) FROM market)
