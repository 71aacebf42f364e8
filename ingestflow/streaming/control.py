"""Running streaming queries until no unseen input is left."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Take every unseen input, then stop (``availableNow``)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_all_available(writers: list[DataStreamWriter]) -> list[StreamingQuery]:
    """Start every writer with ``availableNow`` and wait for all; the first failure stops the rest
    and is raised."""
    return wait_for_all([w.trigger(availableNow=True).start() for w in writers])


def wait_for_all(queries: list[StreamingQuery]) -> list[StreamingQuery]:
    """Wait until all queries have ended; the first failure stops the rest and is raised."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    return queries
