"""User-facing jobs.

Each public job function named after a report takes ``(spark, data_dir)``,
reads the named tables from ``data_dir`` and returns a DataFrame; the
building blocks beneath them take DataFrames and paths.

* ``cook``      -- the cook of one table or a whole manifest (library core).
* ``lake``      -- cook jobs over landed lines; snapshot reconciliation.
* ``loader``    -- the cook driven by manifest, metadata and raw files.
* ``ingest``    -- full, snapshot and incremental imports; high-water marks.
* ``imports``   -- import jobs over the source tables.
* ``publish``   -- view refresh, reloads, stage-and-merge, slice replacement.
* ``views``     -- the account view; column-list scans; raw round trips.
* ``landing``   -- field checks and conversions over landed lines.
* ``catalog``   -- catalog and manifest queries.
* ``holdings``, ``portfolio``, ``accounts`` -- holdings and account reports.
* ``slices``    -- schedule slices and run-log questions.
"""
