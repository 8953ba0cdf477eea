"""Feed lines that count: each line id once, at its earliest delivery in the micro-batch that brings it first.

The ids seen so far are kept in Structured Streaming's keyed state store
(RocksDB), next to the query's checkpoint. A micro-batch looks up only the ids
of its own lines, however long the stream has run, and a replayed micro-batch
finds the state that it first started from.

The state is dealt to a fixed number of stores. Each of them costs every
micro-batch a task with a Python worker of its own, however few lines come, so
there are a few for each core and not one for each part of an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle, StreamingQuery

STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

PARTS_SETTING = "spark.sql.shuffle.partitions"
STORES_PER_CORE = 2


class FirstDelivery(StatefulProcessor):
    """Lets the earliest row of a new key through, and remembers the key for `remember` seconds (default: for good)."""

    def __init__(self, remember: float | None = None):
        self.remember = remember

    def init(self, handle: StatefulProcessorHandle) -> None:
        expiry = None if self.remember is None else int(self.remember * 1000)
        self.seen = handle.getValueState("seen", "seen BOOLEAN", expiry)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if not self.seen.exists():
            self.seen.update((True,))
            yield min(rows, key=lambda row: (row.received_at is None, row.received_at or datetime.min))

    def close(self) -> None:
        pass


def first_deliveries(lines: DataFrame, remember: float | None = None) -> DataFrame:
    """A stream of feed lines without those delivered before; streams of plain text, without line ids, stay as they are.

    Lines of several feeds in one stream are told apart by their column `feed`.
    """
    if "line_id" not in lines.columns:
        return lines
    lines.sparkSession.conf.set(STORE_SETTING, ROCKSDB)  # the only store that keeps typed state per key
    key = [c for c in ("feed", "line_id") if c in lines.columns]
    return lines.groupBy(*key).transformWithState(FirstDelivery(remember), lines.schema, "Append",
                                                  "None" if remember is None else "ProcessingTime")


def started(stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
    """Start `writer` of `stream` with at most STORES_PER_CORE state stores a core; a resumed query keeps the number it has."""
    spark = stream.sparkSession
    usual = spark.conf.get(PARTS_SETTING)
    # A query copies the settings when it starts.
    spark.conf.set(PARTS_SETTING, min(int(usual), STORES_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTS_SETTING, usual)
