"""keyflow: keep primary-keyed tables current from message streams, on Spark.

The library decodes comma-joined topic messages into typed records, merges
them into keyed tables (last write wins, or first write wins), expires rows
by time-to-live, answers key, partition and predicate reads, and deletes
rows, partitions and single columns.  Every operator is a DataFrame
transformation, so batch backfills and Structured Streaming micro-batches
share the same code.
"""

from keyflow.spec import ITEMS, RACKS, VISITS, TableSpec

__all__ = ["ITEMS", "RACKS", "VISITS", "TableSpec"]
