"""tranchebook: structured-credit portfolio reporting on Spark.

Builds a security master from holdings, transactions and a per-security
attribute file, resolves agency ratings into letter grades, buckets
positions by life and coupon, and produces manager, paydown, sale, purchase
and holdings-by-grade reports as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
