"""Jobs composed from operators, each taking (spark, tables_dir)."""
