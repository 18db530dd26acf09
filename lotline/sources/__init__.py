"""Readers and writers: Parquet tables with declared schemas, CSV, JDBC and a read-through cache."""
