-- include: _alerts
SELECT * FROM decoded
