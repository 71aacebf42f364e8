"""ingestflow: spec-driven ingestion, data quality and change capture on Apache Spark.

Recurring drops of CSV files are landed, streamed into append-only bronze tables of raw lines,
parsed by position into typed stage rows, checked by warn/drop/fail rules, split into valid and
quarantined rows, and upserted into current (SCD type 1) silver tables. Quality metrics go to an
event log that reports read back. Everything is expressed with the public DataFrame, SQL and
Structured Streaming APIs so that the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
