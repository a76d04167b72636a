"""Table readers and writers: Parquet tables, the raw layout, JDBC stores."""
