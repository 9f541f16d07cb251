"""One function per job or report, each taking ``(spark, data_dir)``."""
