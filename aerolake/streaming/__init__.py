"""Structured Streaming jobs over a landing folder.

Every job is a ``foreachBatch`` over a file stream, reusing the batch
operators. A micro-batch writes its results under its batch id with dynamic
partition overwrite, so a batch replayed after a restart rewrites the same
partition and outputs stay exactly-once; state is read back from earlier
batches' partitions. Progress is checkpointed in the stream's checkpoint
folder; ``available_now=True`` drains what has landed and stops.
"""
