"""The command line. Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""
