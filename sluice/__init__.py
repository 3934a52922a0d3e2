"""sluice: table ingestion and subscription reporting on Spark.

Copies tables from SQL databases and Parquet folders into an analytical store by
full replacement, append or key-based merge, optionally incremental on a cursor
column; and reports when each account first reached a given plan.  All data work
is expressed with the Spark DataFrame and SQL APIs.
"""

__version__ = "0.1.0"
