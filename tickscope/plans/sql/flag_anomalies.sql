-- include: _features
SELECT * FROM flagged
