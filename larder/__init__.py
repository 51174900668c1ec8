"""Larder: stock-ledger analytics for many tenants on Apache Spark.

The package turns batches and streams of stock movements into a deduplicated,
oversell-guarded ledger, publishes that ledger as a partitioned Parquet lake and a
star schema with data tests, and derives daily demand features, per-product
forecasts, restock advice and purchase orders.  Every operator is a function from
DataFrames to DataFrames that handles all tenants and products in one job.

Layout:

* ``sources``   - readers for the stored tables, CSV uploads, webhook bodies and the lake
* ``functions`` - column expressions shared by operators (UTC calendar, HMAC, rounding)
* ``operators`` - the DataFrame operators, grouped by domain
* ``plans``     - named jobs of (spark, root) that read the tables and compose operators
* ``streaming`` - Structured Streaming versions of the continuous jobs
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python steps (the ordered folds, union-find, model fits) run in worker processes.
# Shipping this package's functions by value means workers need not have it installed.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
