"""Structured Streaming jobs over the purchase log.

Every job reads the log as a file stream, keeps its running aggregates in Spark's state
store under a checkpoint folder, and writes each micro-batch's changed rows to an
append-only result log partitioned by batch id. A restarted job resumes from the
checkpoint; a replayed batch overwrites only its own partition, so rows are neither lost
nor counted twice. The current result is the latest row per key in the log.
"""
