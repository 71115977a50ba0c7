"""Writers: key<TAB>value text, parquet tables and JDBC result tables."""
