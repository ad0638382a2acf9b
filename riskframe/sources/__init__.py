"""Readers and writers: Parquet tables, the store, raw price files, CSV exports and JDBC."""
