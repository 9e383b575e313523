"""Streaming queries that incrementally update tables as files arrive.

Events can arrive weeks late and must not be dropped, so no query uses a watermark. Running totals
are small and kept in Spark's state store. State that grows with the event log is kept in Parquet
tables, from which each micro-batch reads only the relevant time range.

Spark may replay a micro-batch after a failure. Every query here is idempotent, because a batch
either writes a load keyed by its batch ID or merges monotonically increasing values. Each table
must therefore be owned by a single query and its checkpoint.
"""
