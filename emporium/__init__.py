"""emporium: retail order and clickstream analytics on Apache Spark.

The library turns dirty daily drops of customers, products, orders, order
lines and clickstream events into curated, quarantine, silver and gold
tables, a star schema and the reports built on them.  Every operator is a
``DataFrame -> DataFrame`` function written with the DataFrame API, so
Catalyst plans it and the work runs on the executors.

Sub-packages:

* ``functions``  column expressions (strict parsers, masks, path parts)
* ``sources``    readers and writers for drops, partitioned tables and sinks
* ``operators``  quality rules, cleansing, aggregates, warehouse, profiling,
                 governance, table maintenance and synthetic data
* ``streaming``  incremental file ingestion with Structured Streaming
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
