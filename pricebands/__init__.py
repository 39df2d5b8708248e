"""pricebands: Spark-native price-interval forecasting and profiling.

Every operator is a DataFrame -> DataFrame function over named columns, so a
plan is a chain of Catalyst-visible transformations. Subpackages:

* ``sources``    reading, ingesting, upserting and writing the price tables
* ``functions``  column expressions: calendar, weather, intervals, quantiles
* ``operators``  cleaning, encoding, series windows, profiling, scaling,
                 clustering, anomalies, regression and blending
* ``plans``      the named jobs over the price tables, each ``(spark, root)``
* ``streaming``  Structured Streaming versions of the feed jobs
"""
