"""Predefined queries over a directory of tables; each takes ``(spark, data_dir)``."""
