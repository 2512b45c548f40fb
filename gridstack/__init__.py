"""gridstack: a Spark-native warehouse for electricity-grid time series.

The package ingests API responses for four feeds (actual load, day-ahead load
forecast, day-ahead wind and solar forecast, actual generation by production
type), lands them as replaceable daily Parquet units, checks them, and builds
de-duplicated staging tables, fact tables, a calendar dimension and a long
forecast view.  Every job is a lazy Spark plan (DataFrame API), so the same
code runs on a laptop and on a large cluster.

Layout:

* ``gridstack.feeds``       - the four feed definitions and measure lists
* ``gridstack.session``     - session settings and the shared work folder
* ``gridstack.functions``   - reusable column expressions
* ``gridstack.sources``     - declared schemas, readers, landing and table IO
* ``gridstack.operators``   - DataFrame -> DataFrame building blocks
* ``gridstack.plans``       - runnable jobs, each ``job(spark, data_dir)``
* ``gridstack.streaming``   - Structured Streaming jobs
"""

__all__ = ["feeds", "session"]
