"""Streaming ingestion of raw rating lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.jobs.archive import MONTH_COLUMN, MonthlyArchive
from starloom.operators.quality import value_fault
from starloom.sources import schemas
from starloom.sources.batches import AppendTable
from starloom.sources.delimited import RATING_FIELDS, with_parsed_fields
from starloom.streaming.job import StreamJob


class RatingIngest(StreamJob):
    """Appends deduplicated, timestamped ratings and quarantines invalid lines with a reason.

    A line may be redelivered arbitrarily late, so new ratings are deduplicated against the archive
    itself. Each batch reads only the monthly partitions that it affects.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.ratings = MonthlyArchive(spark, self.path("ratings"))
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), f"{schemas.RATING_LINES}, reason string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_parsed_fields(stream_df, RATING_FIELDS).withColumn(
            "reason", value_fault()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.ratings.add(batch_df.where(F.isnull("reason"))),
            lambda: self.quarantine.append(
                batch_df.where(F.isnotnull("reason")), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.ratings.read().drop(MONTH_COLUMN)
