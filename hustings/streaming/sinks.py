"""Exactly-once sinks that commit each micro-batch as a table version numbered by its batch id."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hustings.publishing.versioned import VersionedTable
from hustings.sources.folders import materialize


def start(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that processes available data and stops, or triggers at the interval ``every``.

    Offsets and state are stored in ``checkpoint_dir``, so a restart resumes from there.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _merge_batch_totals(
    aggregates: DataFrame,
    table: VersionedTable,
    merge: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    if table.exists():
        aggregates = materialize(aggregates)
        aggregates = merge(aggregates.unionByName(table.rows_of(aggregates)))
    table.replace(aggregates, version=batch_id)


def build_aggregate_sink(
    stream: DataFrame,
    table: VersionedTable,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a sink that maintains a running aggregate per key.

    ``aggregate`` computes a batch's partial aggregates, and ``merge`` combines partials by key.
    The table is the only state, so executors hold nothing between batches regardless of key count.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id != table.latest_version():
            _merge_batch_totals(aggregate(batch), table, merge, batch_id)

    return stream.writeStream.foreachBatch(write_batch)


def build_distinct_aggregate_sink(
    stream: DataFrame,
    table: VersionedTable,
    seen_key: Sequence[str],
    find_new: Callable[[DataFrame, DataFrame | None], DataFrame],
    aggregate: Callable[[DataFrame, DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a sink like ``build_aggregate_sink`` that also deduplicates across batches.

    ``find_new`` takes a batch and its own earlier results for the batch's ``seen_key`` values (None
    on the first batch), and returns the new rows. ``aggregate`` receives the batch and those rows.
    They are stored in a second table, ``<path>_seen``, which is committed last so that a replayed
    batch finds the same new rows.
    """
    seen_table = VersionedTable(table.spark, f"{table.path.rstrip('/')}_seen", seen_key)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == seen_table.latest_version():
            return
        new_rows = materialize(
            find_new(batch, seen_table.rows_of(batch) if seen_table.exists() else None)
        )
        if batch_id != table.latest_version():
            _merge_batch_totals(aggregate(batch, new_rows), table, merge, batch_id)
        if seen_table.exists():
            seen_table.replace(
                new_rows.unionByName(seen_table.rows_of(new_rows)), version=batch_id
            )
        else:
            seen_table.replace(new_rows, version=batch_id, most_rows=new_rows.count())

    return stream.writeStream.foreachBatch(write_batch)


def build_reduce_sink(
    stream: DataFrame,
    table: VersionedTable,
    reduce: Callable[[DataFrame], DataFrame],
    to_input_rows: Callable[[DataFrame], DataFrame] = lambda stored: stored,
) -> DataStreamWriter:
    """Build a sink that applies ``reduce`` incrementally, for reductions to a few rows per key.

    The table is the only state. Each batch is reduced together with the stored rows for its keys,
    which ``to_input_rows`` converts back to the input schema.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == table.latest_version():
            return
        if table.exists():
            batch = batch.unionByName(
                to_input_rows(table.rows_of(batch)).select(*batch.columns)
            )
        table.replace(reduce(batch), version=batch_id)

    return stream.writeStream.foreachBatch(write_batch)
