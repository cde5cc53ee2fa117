-- include: _features
SELECT * FROM features
