"""Named end-to-end queries.

Each function takes a session and the folder holding the stored tables
(``tick_records``, ``quote_polls``, ``alert_records``, ``model_runs``,
``experiments``) and returns a DataFrame with the query's columns.
"""
