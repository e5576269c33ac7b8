"""Census sources and sinks: schemas, Parquet and JDBC readers, writers."""
