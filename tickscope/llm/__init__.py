"""Training-data operators for text corpora: extraction, filtering, de-duplication,
mixing, scoring and packing of the tables ``documents``, ``pages``, ``labels``,
``benchmark`` and ``conversations``. Nothing else in the library imports this package.
"""
