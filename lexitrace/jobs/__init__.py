"""Entry points, one per analysis, taking (spark, data_dir)."""
