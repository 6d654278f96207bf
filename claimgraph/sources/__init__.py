"""Sources and sinks: Parquet, landing areas, TSV, relational databases and the warehouse."""
