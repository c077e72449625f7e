"""Column expressions.

These use Spark's built-in functions wherever possible. Name similarity, HTML parsing and image processing have no
built-in equivalent, so they are implemented as Arrow-batched Python UDFs.
"""
