"""Streaming jobs that incrementally update lake tables as log files arrive.

No job uses a watermark, so late data is never dropped. Each micro-batch is a single idempotent
commit, so a restart neither loses nor duplicates data. Job state is stored in date-partitioned
lake tables, and each batch reads only the partitions its rows belong to. Spark's state store is
not used, because it could never evict state.
"""
