"""Sources and sinks: landed text files, CSV files, streamed tables and clustered writes."""
