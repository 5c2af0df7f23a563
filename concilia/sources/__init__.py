"""Where data comes from and goes to: Parquet tables, the typed feed, the REST feed, JDBC and report files."""
