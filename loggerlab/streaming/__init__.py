"""Structured Streaming jobs that keep dashboard tables current as readings
and uploads arrive.

Each job runs a stateful streaming aggregation in update mode. Every
micro-batch's changed rows go through ``foreachBatch`` into a changelog:
one new folder per batch attempt, never rewritten. The current table is the
latest version of each key over the finished batches. Spark's checkpoint
(offsets and state) makes a restarted job continue where it stopped; a
batch replayed after a failure lands in a second attempt folder of the same
batch, and readers take one attempt per batch, so nothing counts twice.
No watermark is set: late readings are never dropped, and state is kept per
key (use the RocksDB state store at scale).
"""
