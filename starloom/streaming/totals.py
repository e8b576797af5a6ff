"""Streaming aggregates: per-movie averages, daily genre totals and daily model error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.dates import SECONDS_PER_DAY, to_utc_date
from starloom.functions.numbers import safe_divide, rounded_mean
from starloom.functions.ratings import is_valid_with_timestamp, is_valid
from starloom.operators.catalog import movie_genres, get_movie_titles
from starloom.operators.factors import FactorModel
from starloom.operators.skew import LookupTable
from starloom.operators.votes import USER_MOVIE_KEY, aggregate_rating_totals
from starloom.sources import schemas
from starloom.sources.batches import AppendTable, UpsertTable, RunningTotalsTable
from starloom.sources.delimited import RATING_FIELDS, with_parsed_fields
from starloom.sources.scratch import checkpoint
from starloom.streaming.job import StreamJob


class MovieAverages(StreamJob):
    """Maintain each catalog movie's title and mean rating, in whole stars, from a rating stream.

    The state is only two numbers per movie, so this job uses Spark's built-in stateful aggregation.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame):
        super().__init__(spark, folder)
        self.titles = LookupTable(get_movie_titles(movies), "movie_id")
        self.averages = UpsertTable(
            spark,
            self.path("averages"),
            keys="movie_id bigint",
            values="title string, n_ratings bigint, rating_sum bigint, rating_average double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate_rating_totals(
            stream.dropna(subset=["movie_id", "rating"]), "movie_id"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Checkpoint first: state only advances if the whole batch is read, which a join may skip.
        updated_totals = checkpoint(batch)
        mean = rounded_mean(F.col("rating_sum"), F.col("n_ratings"))
        self.averages.upsert(
            self.titles.join(updated_totals).withColumn("rating_average", mean),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.averages.read()


class GenreDaily(StreamJob):
    """Aggregate the rating count and mean per genre and day from a stream of raw rating lines.

    A rating received more than ``max_delay`` seconds after its event time is counted only as late
    and is written to the ``late`` side table. Unlike a watermark, this rule depends only on the
    record itself, so the result is independent of micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        max_delay: int = SECONDS_PER_DAY,
    ):
        super().__init__(spark, folder)
        self.max_delay = max_delay
        self.genres = LookupTable(movie_genres(movies), "movie_id")
        self.late = AppendTable(
            spark, self.path("late"), f"{schemas.RATINGS}, received_at bigint"
        )
        self.daily = RunningTotalsTable(
            spark,
            self.path("daily"),
            keys="genre string, rating_day date",
            amounts="n_ratings bigint, rating_sum bigint, n_late bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_ratings = with_parsed_fields(stream, RATING_FIELDS).where(
            is_valid_with_timestamp()
        )
        is_late = F.col("received_at") > F.col("rated_at") + self.max_delay
        return valid_ratings.drop("line_id", "raw_line").withColumn("is_late", is_late)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deltas = self.genres.join(batch).select(
            "genre",
            to_utc_date("rated_at").alias("rating_day"),
            (~F.col("is_late")).cast("int").alias("n_ratings"),
            F.when(~F.col("is_late"), F.col("rating")).otherwise(0).alias("rating_sum"),
            F.col("is_late").cast("int").alias("n_late"),
        )
        run_concurrently(
            self.spark,
            lambda: self.daily.add(deltas, batch_id),
            lambda: self.late.append(batch.where("is_late"), batch_id),
        )

    def result(self) -> DataFrame:
        mean = safe_divide("rating_sum", "n_ratings").alias("mean_rating")
        return self.daily.read().select(
            "genre", "rating_day", "n_ratings", mean, "n_late"
        )


class ModelError(StreamJob):
    """Track a model's RMSE and cold-start counts per ingestion day from raw rating lines.

    Rising values indicate that the model needs retraining.
    """

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(spark, folder)
        self.model = model
        self.daily = RunningTotalsTable(
            spark,
            self.path("daily"),
            keys="received_day date",
            amounts="n_ratings bigint, n_new_user bigint, n_new_movie bigint, n_scored bigint, "
            "squared_error double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_ratings = with_parsed_fields(stream, RATING_FIELDS).where(is_valid())
        return valid_ratings.select(
            *USER_MOVIE_KEY, "rating", to_utc_date("received_at").alias("received_day")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deltas = self.model.score(batch, keep_unknown=True).select(
            "received_day",
            F.lit(1).alias("n_ratings"),
            (~F.col("knows_user")).cast("int").alias("n_new_user"),
            (~F.col("knows_movie")).cast("int").alias("n_new_movie"),
            F.isnotnull("score").cast("int").alias("n_scored"),
            ((F.col("score") - F.col("rating")) ** 2).alias("squared_error"),
        )
        self.daily.add(deltas, batch_id)

    def result(self) -> DataFrame:
        rmse = F.sqrt(safe_divide("squared_error", "n_scored"))
        return self.daily.read().withColumn("rmse", rmse).drop("squared_error")
