"""Queries that hand each micro-batch to a Python function, and stop only when it has returned.

Spark stops a query without waiting for the function: it could still be writing
while the query, started again from its checkpoint, writes the same batch.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter


class BatchQuery:
    """A running ``StreamingQuery`` whose ``stop`` waits for the function's last call."""

    def __init__(self, writer: DataStreamWriter, function: Callable[[DataFrame, int], None],
                 start: Callable[[DataStreamWriter], StreamingQuery] = DataStreamWriter.start) -> None:
        self._function, self._lock, self._stopped = function, threading.Lock(), False
        self._query = start(writer.foreachBatch(self._call))

    def _call(self, batch: DataFrame, batch_id: int) -> None:
        with self._lock:
            if self._stopped:
                raise RuntimeError("the query was stopped")
            self._function(batch, batch_id)

    def stop(self) -> None:
        self._query.stop()
        with self._lock:
            self._stopped = True

    def __getattr__(self, name: str):
        return getattr(self._query, name)
