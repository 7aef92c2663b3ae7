"""loadwarden: audited file ingestion on Apache Spark.

Loads landing CSV files into a raw ("bronze") table with lineage columns and
row ids, records every load's count and checksums in a ledger, reconciles
landing folders against what was loaded, and scores the loaded rows with
stored linear models.  Everything is expressed with the public DataFrame,
SQL, Structured Streaming and MLlib APIs.
"""

__version__ = "0.1.0"
