"""Market-wide daily stock analytics on Spark DataFrames.

The package turns landed vendor deliveries (bars, listings, investor flows,
market caps, index levels and scraped price pages) into keyed tables, and runs
screens, indicators, statistics and rule evaluations over every code at once.

Layout:

* ``sources``    declared schemas, table readers, HTML page parsing, table stores
* ``functions``  small column-expression helpers (safe division, correlation, labels)
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``plans``      whole jobs: one function per report, taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming loaders for bars and investor flows
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
