"""shelfprice: Spark-native profiling, featurising and price modelling of product catalogs.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function that
runs as ordinary Spark SQL / MLlib work, so the same code serves a laptop and a
large cluster.  Sub-packages:

- ``functions``: column expressions (text features, URL parsing, vector maths, SMAPE).
- ``sources``: table, CSV-upload, file-store and fetch-response readers and writers.
- ``operators``: table-level operators (listings, profiling, bins, folds, features,
  TF-IDF, models, blending, calibration, images, fetching).
- ``plans``: end-to-end jobs that take a data folder and return a result table.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
