"""Helpers for starting streaming queries and awaiting their termination."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillbook.sources.warehouse import Warehouse


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query using the warehouse's checkpoint location for `name`.

    `every` sets a trigger interval such as `"1 minute"`. Without it, the query processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", warehouse.progress_location(name))
        .trigger(**trigger)
        .start()
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. As soon as one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
