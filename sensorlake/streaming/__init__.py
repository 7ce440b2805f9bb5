"""Structured Streaming jobs that incrementally update a table as files arrive.

Readings can arrive months late, so no watermark is safe, and without one Spark's state store would
grow without bound. These jobs keep their state in the table itself instead: each micro-batch is
aggregated, merged with the affected partitions and committed atomically with its batch ID. Late
data is never dropped, and a batch replayed after a restart is detected and skipped.
"""
