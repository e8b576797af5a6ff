"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sources import files


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and its tables in one directory.

    On restart, Spark retries the uncommitted micro-batch with the same id. To stay idempotent,
    ``process`` reads its tables as of the start of that batch and writes under that batch id.

    Ratings can arrive months late and none may be dropped, so no job uses a watermark. Unbounded
    state is stored in keyed tables, from which each batch reads only the buckets it needs.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering at ``trigger_interval`` (e.g. "1 minute").

        Without an interval, the query processes all available data and then stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self.process)
            .trigger(**trigger)
            .start()
        )

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed batch."""
