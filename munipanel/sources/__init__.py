"""Sources and sinks: CSV and Parquet layers, fetched API pages and forecast payloads."""
