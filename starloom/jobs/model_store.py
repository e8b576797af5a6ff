"""Storage for factor models, and the pointer to the run that downstream jobs should use.

    user_factors.parquet/run_id=RUN/    factor vectors, partitioned by run
    movie_factors.parquet/run_id=RUN/
    runs/RUN.json                       optional run metadata
    searches/SEARCH/                    hyperparameter search logs
    selections/, challenges/            model selection and champion/challenger logs
    best_run_id.txt                     ID of the most recently promoted run

The factor tables may also be unpartitioned with a ``run_id`` column. Such a store is read-only.
"""

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import map_concurrently
from starloom.operators.factors import FactorModel
from starloom.sources import files, schemas
from starloom.sources.dataset import table_path
from starloom.sources.tables import read_parquet, write_parquet

_FACTOR_SCHEMAS = {"user": schemas.USER_FACTORS, "movie": schemas.MOVIE_FACTORS}


def generate_run_id(prefix: str) -> str:
    """Return a unique run ID with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class ModelStore:
    """A folder of factor models, keyed by run ID."""

    spark: SparkSession
    folder: str

    @property
    def user_factors(self) -> DataFrame:
        """User factors (``user_id, features, run_id``) for all runs."""
        return self._read("user", self._table("user"))

    @property
    def movie_factors(self) -> DataFrame:
        """Movie factors (``movie_id, features, run_id``) for all runs."""
        return self._read("movie", self._table("movie"))

    def load(self, run_id: str) -> FactorModel:
        """Load the model for a run. A partially written model raises ``LookupError``."""
        if self._is_read_only():
            tables = (self.user_factors, self.movie_factors)
            factor_dfs = [table.where(F.col("run_id") == run_id) for table in tables]
        else:
            folders = {kind: self._run_folder(kind, run_id) for kind in _FACTOR_SCHEMAS}
            if not all(
                files.is_committed_table(self.spark, path) for path in folders.values()
            ):
                raise LookupError(f"{self.folder} holds no finished model {run_id!r}")
            factor_dfs = [self._read(kind, folder) for kind, folder in folders.items()]
        return FactorModel(*[df.drop("run_id") for df in factor_dfs])

    def save(self, model: FactorModel, run_id: str) -> FactorModel:
        """Save a model under ``run_id`` and return it reloaded. Other runs are unaffected."""
        if self._is_read_only():
            raise PermissionError(
                f"the factor tables in {self.folder} are not partitioned by run"
            )

        def write_factors(kind: str) -> None:
            factors_df = model.users if kind == "user" else model.movies
            float_df = factors_df.select(
                f"{kind}_id", F.col("features").cast("array<float>")
            )
            write_parquet(float_df, self._run_folder(kind, run_id))

        map_concurrently(self.spark, write_factors, _FACTOR_SCHEMAS)
        return self.load(run_id)

    def describe(self, run_id: str, **metadata: object) -> None:
        """Write metadata for a run, such as its training cutoff time."""
        path = files.join(
            self.folder, "runs", f"{files.validate_path_segment(run_id)}.json"
        )
        files.write_json_record(self.spark, path, {"run_id": run_id, **metadata})

    def hand_on(self, run_id: str) -> None:
        """Promote a run so that downstream jobs use it by default."""
        files.write_text(self.spark, self._hand_off_file(), run_id)

    def best_run_id(self) -> str:
        """Return the ID of the most recently promoted run."""
        run_id = files.read_text(self.spark, self._hand_off_file())
        if run_id is None:
            raise LookupError(f"no run has been handed on in {self.folder}")
        return run_id.strip()

    def _is_read_only(self) -> bool:
        path = self._table("user")
        if files.is_file(self.spark, path):
            return True
        entries = map(
            files.name_of, files.glob_paths(self.spark, files.join(path, "*"))
        )
        return not all(name.startswith(("run_id=", "_", ".")) for name in entries)

    def _table(self, kind: str) -> str:
        return table_path(self.folder, f"{kind}_factors")

    def _run_folder(self, kind: str, run_id: str) -> str:
        return files.join(
            self._table(kind), f"run_id={files.validate_path_segment(run_id)}"
        )

    def _hand_off_file(self) -> str:
        return files.join(self.folder, "best_run_id.txt")

    def _read(self, kind: str, path: str) -> DataFrame:
        return read_parquet(self.spark, path, _FACTOR_SCHEMAS[kind])


def import_model(
    spark: SparkSession, mllib_path: str, model_folder: str, run_id: str
) -> None:
    """Import a saved MLlib ALS model, or a pipeline containing one, under ``run_id``."""
    if files.glob_paths(spark, files.join(mllib_path, "stages")):
        stages = PipelineModel.load(mllib_path).stages
        als_model = next(
            (stage for stage in stages if isinstance(stage, ALSModel)), None
        )
        if als_model is None:
            raise ValueError(f"{mllib_path} holds no ALS model")
    else:
        als_model = ALSModel.load(mllib_path)
    entity_id = F.col("id").cast("bigint")
    model = FactorModel(
        als_model.userFactors.select(entity_id.alias("user_id"), "features"),
        als_model.itemFactors.select(entity_id.alias("movie_id"), "features"),
    )
    ModelStore(spark, model_folder).save(model, run_id)
