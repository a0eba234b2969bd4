"""tunestar: star-schema loads and usage analytics for a music-streaming service, on Spark.

The library turns the service's raw activity log, its CSV activity export and its song
catalogue into three star schemas (a Parquet lake, a relational star with upserts and a
warehouse star with insert-if-absent rules) and into keyed lookup tables for serving
questions, then answers usage questions over them.

Layout:

* ``sources``   -- readers with declared schemas, file scans and sinks (Parquet, CSV, JSON, catalog).
* ``functions`` -- column expressions: epoch conversions, calendar parts, strict casts, labels.
* ``operators`` -- reusable DataFrame operators: merges, dense sequence ids, lookup joins,
  constraint checks and top-k.
* ``plans``     -- table builders and end-to-end loads per star profile, plus analytic,
  data-quality and approximate queries.
* ``streaming`` -- Structured Streaming jobs over delivered log files.
* ``jobs``      -- every job by name; ``python -m tunestar`` lists, runs or explains them.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
