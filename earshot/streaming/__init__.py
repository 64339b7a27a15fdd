"""Streaming jobs that incrementally update stored tables.

Late data must never be dropped, so there is no watermark to evict state. Spark's state store therefore holds only a
compact index of reviews (the directory), and everything else lives in the store's day-partitioned tables. Each
micro-batch reads and rewrites only the affected partitions and records its batch ID in the same transaction. This
gives exactly-once results regardless of ordering, batching and replays. Use a separate store for each job.
"""
