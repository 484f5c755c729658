"""Writers for CSV reports and for Parquet tables with overwrite, append or upsert semantics."""
