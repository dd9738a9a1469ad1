"""Configuration and startup of streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.sources.storage import exists, put_marker

BatchHandler = Callable[[DataFrame, int], None]

_SKIP_STARTED_MARKER = "_skip_begun"
_POSITIONED_MARKER = "_positioned"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's trigger and the location of its tables and checkpoint.

    With an ``interval`` such as '1 second' the job runs until it is stopped. Without one it processes all available
    data and terminates. Either way, a job restarted on the same ``folder`` resumes from its checkpoint.
    """

    folder: str
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the job's folder."""
        return f"{self.folder}/{name}"

    def start(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` per micro-batch. It must be idempotent, as failed batches replay."""
        put_marker(stream.sparkSession, self.path(_POSITIONED_MARKER))
        return self._run(stream, handler, mode)

    def skip_backlog(self, stream: DataFrame) -> None:
        """Make a new stateless job start from the latest offsets. This is a no-op if the job has already run.

        The checkpoint is advanced past the backlog without reading it. If the skip is interrupted, the next call
        completes it.
        """
        spark = stream.sparkSession
        if not exists(spark, self.path("checkpoint")):
            put_marker(spark, self.path(_SKIP_STARTED_MARKER))
        if exists(spark, self.path(_SKIP_STARTED_MARKER)) and not exists(
            spark, self.path(_POSITIONED_MARKER)
        ):
            StreamJob(self.folder)._run(stream, _ignore, "append").awaitTermination()
            put_marker(spark, self.path(_POSITIONED_MARKER))

    def _run(
        self, stream: DataFrame, handler: BatchHandler, mode: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode).foreachBatch(handler).trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.path("checkpoint"))


def _ignore(batch: DataFrame, batch_id: int) -> None:
    """Skip a batch without reading it."""
