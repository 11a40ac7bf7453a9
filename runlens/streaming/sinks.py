"""Starting stream queries with Spark's file sink, and waiting for them.

The file sink's commit log makes a restarted query write each micro-batch
exactly once, and readers see committed files only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_append(frame: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 partition_by: Iterable[str] = ()) -> StreamingQuery:
    """Append a stream to the Parquet table at ``path``; by default it stops once it has caught up."""
    return (frame.writeStream.format("parquet").outputMode("append").partitionBy(*partition_by)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(path))


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` trigger; re-raise failures."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
