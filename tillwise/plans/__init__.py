"""Reports grouped by topic. Each takes ``(spark, data)`` and returns a DataFrame."""
