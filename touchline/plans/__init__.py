"""Batch jobs.

Every job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads the store at ``data_dir``. Jobs that write
also take ``out_dir``: set it to ``data_dir`` to update the store in place, or omit it to write to a new directory under the
cluster's checkpoint directory. Each ``*_sql`` module is a plain SQL reference implementation of its sibling, used in tests.
"""
