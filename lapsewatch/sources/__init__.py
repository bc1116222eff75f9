"""Sources and sinks: Parquet tables, CSV files, the catalog and relational databases."""
