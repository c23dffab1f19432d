"""skyfold: airline operations analytics on Apache Spark.

The package turns raw on-time CSV lines and operations-feed flight legs into
typed tables, validation reports, fuel-cost rollups, mergeable passenger
statistics and repaired "ghost" legs (legs that did not land where planned).

Every operator is a lazy DataFrame transformation built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet scan
and pick join strategies; nothing is collected to the driver.

Layout:
    functions/  column expressions (parsing, clock times, bands)
    sources/    readers for the raw tables and the CSV line parser
    operators/  DataFrame -> DataFrame operators (aggregations, joins, windows)
    plans/      end-to-end jobs over a table folder, including durable writes
    streaming/  Structured Streaming versions of the ingestion and rollups
"""

__version__ = "0.1.0"
