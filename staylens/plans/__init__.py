"""Batch jobs and reports, grouped by subject.

Each module defines reusable, parameterized DataFrame transformations, followed by queries with the signature
``(spark, data_dir)`` that apply them to the tables in a data directory. Queries that persist data write to
``folder``, which defaults to a new directory. Each query has an independent reference implementation in a
``.sql`` file of the same name, and the tests compare the two results.
"""
