"""storeledger: retail sales analytics on Apache Spark.

The package cleans raw sales lines, models them as a star schema, profiles
and reports on them, segments customers by recency, frequency and spend, and
keeps line tables current from CSV exports and correction feeds, in batch or
as Structured Streaming jobs. Every operator takes and returns Spark
DataFrames; the caller owns the session, the paths and the credentials.
"""

__version__ = "0.1.0"
