"""Access to a dataset directory: one rating service's tables, each stored as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import files, schemas
from starloom.sources.tables import read_parquet


def table_path(base_dir: str, table_name: str) -> str:
    """Return the path of the named Parquet table under ``base_dir``."""
    return files.join(base_dir, f"{table_name}.parquet")


@dataclass(frozen=True)
class Dataset:
    """The typed tables in a dataset directory, plus the raw lines that are not yet ingested."""

    spark: SparkSession
    folder: str

    @property
    def ratings(self) -> DataFrame:
        return self._read("ratings", schemas.RATINGS)

    @property
    def movies(self) -> DataFrame:
        return self._read("movies", schemas.MOVIES)

    @property
    def users(self) -> DataFrame:
        return self._read("users", schemas.USERS)

    @property
    def rating_lines(self) -> DataFrame:
        return self._read("rating_lines", schemas.RATING_LINES)

    @property
    def movie_lines(self) -> DataFrame:
        return self._read("movie_lines", schemas.LINES)

    @property
    def user_lines(self) -> DataFrame:
        return self._read("user_lines", schemas.LINES)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return read_parquet(self.spark, table_path(self.folder, table_name), schema)
