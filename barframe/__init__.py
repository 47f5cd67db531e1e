"""barframe: daily market-price pipelines as Spark DataFrame jobs.

The package cleans landed quote deliveries into typed daily bars, merges them
repeatably into a stored price table, keeps a type-2 history of corrections,
computes moving averages, momentum and RSI, checks data quality, forecasts each
series and publishes actuals beside forecasts.

Layout:

* ``functions``  - column expressions (ticker and date normalisation, lenient numbers).
* ``sources``    - table schemas, readers for stored and landed data, writers.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``plans``      - whole jobs over a folder of tables, ``(spark, base_dir) -> DataFrame``.
* ``streaming``  - Structured Streaming versions of the load jobs.
"""

__version__ = "0.1.0"
