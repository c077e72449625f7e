"""Streaming jobs that incrementally update tables as files arrive, using the same operators as the batch jobs."""
