"""The jobs: one function per job, at DataFrame level and as ``*_job(spark, root)``."""
