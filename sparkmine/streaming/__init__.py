"""Restartable Structured Streaming jobs.

Every job reads an append-only folder of Parquet files (new files are new input), processes
it in micro-batches and keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off. Sinks are written per micro-batch into ``batch_id=<n>`` partitions with
overwrite semantics: a batch replayed after a failure rewrites its own partition and nothing
is counted twice.
"""
