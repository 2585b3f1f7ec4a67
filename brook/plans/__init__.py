"""The named jobs over the platform tables, each a function of (spark, data_dir)."""
