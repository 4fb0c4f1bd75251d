"""tablesmith: metadata-driven batch loading and publishing of tables on Spark.

The package turns raw delimited landings into typed, deduplicated, partitioned
ORC tables ("cooking"), imports relational tables in full, as snapshots or
incrementally, refreshes materialized views by reporting period, publishes
tables by reload, merge or slice replacement, and answers questions about
schedule slices, run logs and portfolio holdings.  Every step is a DataFrame
transformation built from Spark's own operators and expressions.

Subpackages:

* ``functions`` -- column expressions (forgiving conversions, text clean-up).
* ``sources``   -- readers: landed lines, delimited files, ORC, views, catalogs.
* ``sinks``     -- writers: raw text, ORC tables and snapshots, catalog tables.
* ``operators`` -- DataFrame -> DataFrame transforms (dedup, binding, filters).
* ``plans``     -- user-facing jobs: cook, ingest, materialize, publish,
  schedule slices, portfolio reports.
* ``streaming`` -- Structured Streaming versions of the maintained tables.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
