"""Ready-made reports over a folder of parquet tables, and end-to-end file jobs."""
