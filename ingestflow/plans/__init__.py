"""Ready-made jobs over a folder of staged and operational tables.

Every job takes ``(spark, root)``, where ``root`` holds one ``<table>.parquet`` per table, and
returns a DataFrame. Jobs that maintain tables (bronze, silver, quarantine, event log) write them
under a fresh work folder below the session's checkpoint directory and return what they wrote.
"""
