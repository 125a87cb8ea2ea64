"""Dimension-table builder for a health-programme data warehouse, written on Spark.

The package turns raw operational tables (site list, patient register, WHO-stage
baselines, clinical visits and data-upload manifests) into warehouse dimensions:
a calendar with fiscal quarters, facilities with their latest visit and upload,
de-duplicated patients with baselines, partners, agencies and ART outcome codes.
It also carries the data-quality and reporting queries that explain those
dimensions, incremental and streaming refreshes, and a full-refresh loader.

Layout:

* ``sources``   -- declared schemas, Parquet and JDBC readers, warehouse targets
* ``functions`` -- column expressions (date keys, fiscal quarters, name folding)
* ``operators`` -- reusable table operators (latest per key, null-safe lookups, ...)
* ``plans``     -- the dimension builders and the reporting/quality queries
* ``streaming`` -- Structured Streaming jobs that keep results current
* ``jobs``      -- one callable per query, taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
