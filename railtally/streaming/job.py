"""Run a streaming job until it has processed all available data or is signalled to stop."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """Unstarted, checkpointed stream writers and a `read` callable that returns their stored output."""

    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def drain(self) -> StreamJob:
        """Process all data that has arrived since the last run, then stop."""
        with self._running(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()
        return self

    def follow(self, stop_event: Event, every_seconds: int = 60) -> StreamJob:
        """Run on a processing-time trigger until `stop_event` is set, then drain any pending data."""
        with self._running(processingTime=f"{every_seconds} seconds") as queries:
            while not stop_event.wait(timeout=1):
                for query in queries:
                    if error := query.exception():
                        raise error
        return self.drain()

    def follow_flushes(
        self, stop_event: Event, is_due: Callable[[datetime], bool]
    ) -> StreamJob:
        """Like `follow`, but trigger runs by polling `is_due` every second with the last run's start time."""
        while not stop_event.is_set():
            last_run_start = datetime.now(timezone.utc)
            self.drain()
            while not (stop_event.wait(timeout=1) or is_due(last_run_start)):
                continue
        return self.drain()

    @contextmanager
    def _running(self, **trigger_options: object) -> Iterator[list[StreamingQuery]]:
        queries: list[StreamingQuery] = []
        try:
            for writer in self.writers:
                queries.append(writer.trigger(**trigger_options).start())
            yield queries
        finally:
            for query in queries:
                query.stop()
