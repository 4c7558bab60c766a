"""Streaming jobs: the batch transforms under Structured Streaming.

Jobs whose state is one stateful operator (de-duplication, a grouped
aggregate, cache windows per id) use Spark's own state store. The live map
goes on from the map that it published last. Jobs that carry several pieces of
state across micro-batches (the ingest's first-seen ids and running total) run each micro-batch as a
batch job in ``foreachBatch`` and keep their state in a :class:`BatchLedger`,
which makes a replayed micro-batch reuse its first result instead of
counting twice.
"""
