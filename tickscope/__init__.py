"""tickscope: market-tick analytics on Spark.

The package turns raw quote feeds (topic records holding JSON ticks, stored
quote-service responses, alert records and training-run records) into clean
ticks, sliding-window features, anomaly scores, alerts, market reports, run
analytics and trained models. Every operator is a DataFrame -> DataFrame
function built from Spark SQL expressions, so the same code serves batch
tables and Structured Streaming where the semantics allow it.

Layout:
  sources/    readers and writers: tables, topics, the Parquet lake
  functions/  column-level helpers: JSON decoding, time parsing, ordering
  operators/  the data work, one module per area (ingest, features, market,
              alerts, runs, training, isolation)
  streaming/  Structured Streaming forms of the feature and alert jobs
  plans/      named end-to-end queries taking (spark, data_root)
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
