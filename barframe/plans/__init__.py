"""Whole jobs over a folder of tables: ``job(spark, base_dir, ...) -> DataFrame``.

``base_dir`` holds one Parquet table per name (``quote_feed.parquet``,
``stock_prices.parquet``, ...). Jobs that write keep their output under the
session's shared work folder (``spark.checkpoint.dir``) unless a location is
passed, and return a scan of what they wrote.
"""
