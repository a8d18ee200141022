"""Jobs: batch pipelines and the per-table query jobs that take ``(spark, data_dir)``."""
