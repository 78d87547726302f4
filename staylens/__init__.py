"""staylens: short-term rental market analytics on Apache Spark.

The package turns a rental platform's listing, calendar, review and area tables
into the reports behind a market dashboard, text summaries of guest reviews,
and price models with their feature preparation.  Every job is a composition
of DataFrame operations, so Catalyst plans it and executors run it.

Layout:

- ``sources``: declared schemas, table readers, file scans and ingest jobs.
- ``functions``: column expressions (coordinates, distances, map cells, bins,
  text tokens, rounding).
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, profiling,
  encoding, scaling, splits, neighbour search, language and sentiment).
- ``ml``: MLlib price models, metrics and model storage.
- ``plans``: the named reports and jobs, each a function of
  ``(spark, base_dir)`` that reads the tables under ``base_dir``.
- ``streaming``: Structured Streaming jobs over the review feed.
"""

__version__ = "0.1.0"
