"""Structured Streaming versions of the incremental jobs.

Each job reads its table as a file stream with the declared schema, keeps its state in the
streaming state store (RocksDB), and merges each micro-batch's changed groups into a
``BucketedTarget`` through ``foreachBatch``. The final result never depends on arrival order,
batching or restarts: the aggregates are order-free (``seq``/``id`` decide what is last),
repeated rows are dropped by id, and merging a micro-batch again changes nothing.
"""
