"""Structured Streaming jobs.

Every job reads newly landed files with an explicit schema, keeps its
progress in a checkpoint folder, and writes either through Spark's
exactly-once file sink or through ``foreachBatch`` into a folder per batch
id, overwritten if the batch is replayed.  A stop and restart with the same
checkpoint therefore neither loses nor repeats output.
"""
