"""Structured Streaming jobs that keep results current as rows arrive.

Each job reads a table folder as a file stream under an explicit schema.
Spark's own stateful operators drop rows that came before, so the work of a
batch follows from its own rows and not from the history.  ``foreachBatch``
then merges the batch's sums into the result, which lies in Parquet folders
keyed by batch id.  A batch replayed after a failure rewrites its own folder
instead of adding to it, which gives exactly-once results on restart.
"""
