"""Brute-force reference implementations of the jobs that SQL cannot express. Functions are named after their jobs."""
