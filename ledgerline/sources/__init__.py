"""Sources and sinks: tables by name, delimited text, Parquet and CSV exports,
sorted fact tables, the replace-by-date table and a JDBC database sink."""
