"""Structured Streaming forms of the jobs.

Sources are file streams over staged copies of the tables (or a Kafka topic
on a cluster); every query checkpoints below the shared folder named by
``spark.checkpoint.dir``, so a stopped query resumes where it left off.
"""
