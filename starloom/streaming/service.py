"""Run a streaming job on an input directory that receives files of raw rating lines."""

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.model_store import ModelStore
from starloom.operators.factors import FactorModel
from starloom.sources.dataset import Dataset
from starloom.sources.delimited import RATING_FIELDS, parse_lines, stream_lines
from starloom.streaming.ingest import RatingIngest
from starloom.streaming.online_factors import OnlineFactorUpdater
from starloom.streaming.recommendations import RecommendationRefresher
from starloom.streaming.sessions import RatingSessions
from starloom.streaming.totals import GenreDaily, ModelError, MovieAverages
from starloom.streaming.votes import LatestRatings

# Job name -> (job class, static inputs). Some jobs consume raw lines, the others parsed ratings.
_RAW_LINE_JOBS = {
    "ingest": (RatingIngest, ()),
    "genre-daily": (GenreDaily, ("movies",)),
    "model-error": (ModelError, ("model",)),
    "recommendations": (RecommendationRefresher, ("model", "ratings")),
    "online-factors": (OnlineFactorUpdater, ("model",)),
}
_RATING_JOBS = {
    "movie-averages": (MovieAverages, ("movies",)),
    "current-votes": (LatestRatings, ()),
    "sessions": (RatingSessions, ()),
}
STREAM_JOBS = _RAW_LINE_JOBS | _RATING_JOBS


def follow(
    spark: SparkSession,
    job: str,
    inbox_folder: str,
    output_folder: str,
    data_dir: str | None = None,
    model_folder: str | None = None,
    run_id: str | None = None,
    every: str | None = None,
    save_as: str | None = None,
) -> DataFrame:
    """Run a streaming job that updates its tables from rating files arriving in ``inbox_folder``.

    If ``every`` is a trigger interval such as "1 minute", the job runs until stopped. Otherwise it
    processes the files added since its last run and returns its output table. Movies and historical
    ratings are read from ``data_dir`` and the model from ``model_folder``; each is required only if
    the job uses it.

    With ``save_as``, online-factors saves its updated model under that run id once it has processed
    all available files. On later runs, keep passing the ``run_id`` of the original base model.
    """
    if save_as and (job != "online-factors" or every or run_id in (None, save_as)):
        raise ValueError(
            "save_as needs the job online-factors, no interval and another run id"
        )

    def load_static_input(name: str) -> DataFrame | FactorModel:
        if name == "model" and model_folder:
            store = ModelStore(spark, model_folder)
            return store.load(run_id or store.best_run_id())
        if name != "model" and data_dir:
            dataset = Dataset(spark, data_dir)
            return dataset.movies if name == "movies" else dataset.ratings
        raise ValueError(f"the job {job} needs a folder to read its {name} from")

    job_class, input_names = STREAM_JOBS[job]
    stream_job = job_class(spark, output_folder, *map(load_static_input, input_names))
    lines_df = stream_lines(spark, inbox_folder)
    stream_df = (
        lines_df if job in _RAW_LINE_JOBS else parse_lines(lines_df, RATING_FIELDS)
    )
    stream_job.start(stream_df, every).awaitTermination()
    if save_as:
        ModelStore(spark, model_folder).save(stream_job.model(), save_as)
    return stream_job.result()
