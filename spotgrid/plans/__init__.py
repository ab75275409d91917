"""Named jobs. Each takes ``(spark, base_dir, ...)`` and returns a DataFrame; parameters are keywords."""
