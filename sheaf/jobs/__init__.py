"""One ``(spark, base_dir) -> DataFrame`` function per named query over the Parquet tables in ``base_dir``."""
