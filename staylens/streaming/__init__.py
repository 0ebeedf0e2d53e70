"""Structured Streaming jobs.

Each ``start_*`` function takes a stream, a sink and a checkpoint folder, and returns the running query.
All jobs resume from their checkpoint and write retried batches idempotently. The predefined queries that take
``(spark, data_dir)`` run a job over a table's backlog and return its output. The store and checkpoint are kept in
``folder``, which defaults to a new folder; reusing an earlier run's folder resumes where that run stopped.
"""
