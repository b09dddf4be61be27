"""playledger: listening-history analytics on Apache Spark.

One listener's play history ("scrobbles") is kept as three Parquet tables
(artists, tracks, scrobbles). The package loads raw landed API pages into
them, repairs track metadata and answers dashboard questions with
DataFrame operators: charts, listening time, rank movement, catalogue
search and per-track drill-downs.

Subpackages:

* ``sources``   - readers with declared schemas for stored tables, landed
  pages, track metadata and the streaming-service export.
* ``functions`` - column expressions shared by the operators (trimming,
  digit parsing, local time, base titles, duration parsing).
* ``operators`` - pure DataFrame -> DataFrame operators.
* ``plans``     - write jobs over a warehouse folder (ingest, repair,
  compaction, model publishing) and the per-query job functions.
* ``streaming`` - Structured Streaming loads and live counters.
"""

from playledger.session import configure, shared_dir

__all__ = ["configure", "shared_dir"]
