-- include: _features
SELECT * FROM scored
