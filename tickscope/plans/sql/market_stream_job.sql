-- include: _features
SELECT * FROM flagged WHERE event_timestamp <= (SELECT max(event_timestamp) FROM market)
