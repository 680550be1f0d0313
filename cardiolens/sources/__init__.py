"""Sources and sinks: Parquet tables, database tables over JDBC, landed CSV lines."""
