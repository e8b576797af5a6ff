"""End-to-end tests of the file-based batch jobs, invoked as a scheduler would. All data is synthetic."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.recommendation import ALS

from starloom import cli
from starloom.jobs import promotion, reports, workflow
from starloom.jobs.ingest import ingest, ingest_strictly, quarantine_ratings
from starloom.jobs.model_store import ModelStore, import_model
from starloom.jobs.recommend import recommend_movies
from starloom.jobs.split import split_ratings
from starloom.jobs.stages import Stage, run_stages
from starloom.operators.factors import FactorModel
from starloom.operators.recommend import recommend
from starloom.plans.registry import get_named_queries
from starloom.sources import schemas
from starloom.sources.dataset import table_path
from starloom.sources.tables import create_local_df, write_parquet
from tests.helpers import (
    assert_rows_equal,
    read_csv_lines,
    get_data_file_mtimes,
    collect_lists_by_id,
    collect_rows,
    create_vector_df,
)

RATINGS = [
    (user, movie, 1 + movie % 4 + user % 2, 7 * user + 3 * movie)
    for user in range(20)
    for movie in range(12)
    if (user + movie) % 4
]


@pytest.fixture(scope="module")
def raw_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("raw")
    lines_by_table = {
        "ratings": ["::".join(map(str, row)) for row in RATINGS] + ["", "not a rating"],
        "movies": [f"{movie}::Film {movie} (2001)::Drama|War" for movie in range(12)]
        + ["50::Unrated, Alas (1999)::Noir"],
        "users": [f"{user}::F::25::3::00417" for user in (0, 1, 1, 99)],
    }
    for name, lines in lines_by_table.items():
        (folder / f"{name}.dat").write_text("\n".join(lines) + "\n")
    return str(folder)


@pytest.fixture(scope="module")
def finished_run(spark, raw_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("run"))
    cli.main(
        [
            "run-all",
            "--raw-folder",
            raw_folder,
            "--output-folder",
            folder,
            "--list-length=2",
        ]
    )
    return workflow.Outputs.under(folder)


@pytest.fixture
def ratings(spark):
    return create_local_df(spark, RATINGS, schemas.RATINGS)


@pytest.fixture
def ratings_path(ratings, tmp_path):
    write_parquet(ratings, str(tmp_path / "ratings"))
    return str(tmp_path / "ratings")


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


def make_model_with_offset(spark, offset):
    """Build a model that overpredicts every rating in ``RATINGS`` by ``offset``."""
    return FactorModel(
        create_vector_df(
            spark, "user_id", [[1, user % 2 + offset] for user in range(20)]
        ),
        create_vector_df(
            spark, "movie_id", [[1 + movie % 4, 1] for movie in range(12)]
        ),
    )


def test_ingest_returns_row_counts_and_overwrites_output(spark, raw_folder, tmp_path):
    for _ in range(2):
        counts = ingest(spark, raw_folder, str(tmp_path))
    assert counts == [
        ("ratings", 182, 180, 180),
        ("movies", 13, 13, 25),
        ("users", 4, 4, 4),
    ]
    assert_rows_equal(spark.read.parquet(table_path(str(tmp_path), "ratings")), RATINGS)


def test_quarantine_keeps_first_occurrence_of_duplicates(spark, tmp_path):
    lines = [(9, "1::2::3::4"), (5, "+1::02::3::4"), (6, "1::2::3"), (7, "1::2::9::4")]
    accepted_path = str(tmp_path / "accepted")
    rejected_path = str(tmp_path / "rejected")
    rejected_df = quarantine_ratings(
        create_local_df(spark, lines, schemas.LINES), accepted_path, rejected_path
    )
    assert_rows_equal(spark.read.parquet(accepted_path), [(1, 2, 3, 4, 5)])
    assert_rows_equal(
        rejected_df.drop("raw_line"),
        [(9, "repeat"), (6, "field_count"), (7, "bad_rating")],
    )


def test_strict_ingest_quarantines_malformed_lines(spark, raw_folder, tmp_path):
    accepted_path = str(tmp_path / "accepted")
    rejected_path = str(tmp_path / "rejected")
    rejected_df = ingest_strictly(
        spark, f"{raw_folder}/ratings.dat", accepted_path, rejected_path
    )
    assert_rows_equal(spark.read.parquet(accepted_path).drop("line_id"), RATINGS)
    assert_rows_equal(
        rejected_df, [(180, "", "blank"), (181, "not a rating", "field_count")]
    )


def test_reports_are_written_as_csv_without_a_header(finished_run):
    assert read_csv_lines(finished_run.genre_popularity) == [
        "Drama,180,3.0",
        "Noir,1,",
        "War,180,3.0",
    ]
    assert {"0,Film 0,2.0", '50,"Unrated, Alas",'} < set(
        read_csv_lines(finished_run.movie_averages)
    )


def test_report_supports_header_and_custom_precision(spark, finished_run, tmp_path):
    reports.movie_averages(
        spark, finished_run.joined, str(tmp_path), digits=2, header=True
    )
    assert {"movie_id,title,rating_average", "0,Film 0,1.67"} < set(
        read_csv_lines(tmp_path)
    )


def test_recommendations_can_exclude_seen_movies_and_fan_out_by_genre(
    spark, finished_run, tmp_path
):
    users_path, movies_path, seen_path = (
        table_path(finished_run.cleaned, name)
        for name in ("users", "movies", "ratings")
    )
    recs_df = recommend_movies(
        spark,
        finished_run.models,
        users_path,
        movies_path,
        str(tmp_path),
        None,
        10,
        seen_path,
        fan_out=True,
    )
    unseen = [
        (user, movie)
        for user in (0, 1)
        for movie in range(12)
        if (user + movie) % 4 == 0
    ]
    assert_rows_equal(recs_df.select("user_id", "movie_id_recommended"), 2 * unseen)


def test_unknown_run_id_leaves_published_recommendations_unchanged(
    spark, small_data, finished_run
):
    users_path, movies_path = (
        table_path(finished_run.cleaned, name) for name in ("users", "movies")
    )
    mtimes_before = get_data_file_mtimes(finished_run.recommendations)
    for folder in (small_data, finished_run.models):
        with pytest.raises(LookupError, match="rnu2"):
            recommend_movies(
                spark,
                folder,
                users_path,
                movies_path,
                finished_run.recommendations,
                "rnu2",
            )
    assert get_data_file_mtimes(finished_run.recommendations) == mtimes_before


def test_rejects_table_missing_required_columns(spark, finished_run, tmp_path):
    movies_path = table_path(finished_run.cleaned, "movies")
    with pytest.raises(ValueError, match="user_id, rating, rated_at"):
        split_ratings(
            spark, movies_path, str(tmp_path / "train"), str(tmp_path / "validation")
        )


def test_resume_keeps_completed_output_and_overwrites_partial_output(
    spark, raw_folder, tmp_path
):
    folder = str(tmp_path)
    outputs = workflow.Outputs.under(str(tmp_path))
    assert workflow.run_reports(spark, raw_folder, folder, stop_after="join") == [
        "ingest",
        "join",
    ]
    mtimes_before = get_data_file_mtimes(folder)
    Path(outputs.genre_popularity).mkdir()
    Path(outputs.genre_popularity, "part-cut-off.csv").write_text("Drama,1")

    resumed_stages = workflow.run_reports(spark, raw_folder, folder, resume=True)

    assert resumed_stages == ["movie-averages", "genre-popularity"]
    assert mtimes_before.items() <= get_data_file_mtimes(folder).items()
    assert read_csv_lines(outputs.genre_popularity) == [
        "Drama,180,3.0",
        "Noir,1,",
        "War,180,3.0",
    ]
    assert workflow.run_reports(spark, raw_folder, folder, resume=True) == []


def test_resume_after_training_failure_skips_completed_trials(
    spark, raw_folder, tmp_path
):
    folder = str(tmp_path)
    outputs = workflow.Outputs.under(str(tmp_path))
    with patch.object(ModelStore, "hand_on", side_effect=OSError("made-up stop")):
        with pytest.raises(ExceptionGroup, match="failed stages: train"):
            workflow.run_all(spark, raw_folder, folder, blocks=2)
    mtimes_before = get_data_file_mtimes(outputs.models)

    resumed_stages = workflow.run_all(spark, raw_folder, folder, resume=True, blocks=2)

    assert (
        resumed_stages == ["train", "recommend"]
        and get_data_file_mtimes(outputs.models) == mtimes_before
    )
    trial_logs = Path(outputs.models).glob("searches/*/trial-*.json")
    assert [json.loads(path.read_text())["blocks"] for path in trial_logs] == [2] * 4


def test_failed_stage_blocks_only_downstream_stages(spark, tmp_path):
    called, failing = [], {"b"}

    def job(_, name, setting=0):
        called.append(name)
        if name in failing:
            raise OSError("made-up failure")

    def build_dag(setting):
        b = Stage(
            "b",
            job,
            {"name": "b", "setting": setting},
            [Stage("c", job, {"name": "c"})],
        )
        return Stage("a", job, {"name": "a"}, [b, Stage("d", job, {"name": "d"})])

    with pytest.raises(ExceptionGroup, match="failed stages: b"):
        run_stages(spark, build_dag(0), str(tmp_path))
    assert sorted(called) == ["a", "b", "d"]
    failing.clear()
    assert run_stages(spark, build_dag(0), str(tmp_path), resume=True) == ["b", "c"]
    assert run_stages(spark, build_dag(1), str(tmp_path), resume=True) == ["b", "c"]
    assert run_stages(spark, build_dag(1), str(tmp_path)) == ["a", "b", "c", "d"]


@pytest.mark.parametrize("method", ["random", "hash", "time", "per-user-time"])
def test_union_of_train_and_validation_equals_input(spark, ratings, tmp_path, method):
    paths = [str(tmp_path / name) for name in ("ratings", "train", "validation")]
    write_parquet(ratings, paths[0])
    split = split_ratings(
        spark, *paths, train_ratio=2, validation_ratio=1, method=method
    )
    assert_rows_equal(spark.read.parquet(*paths[1:]).select(*ratings.columns), RATINGS)
    assert split.n_train == split.tables.train.count() == pytest.approx(120, abs=20)
    assert split.n_train + split.n_validation == len(RATINGS)


def test_load_rejects_partially_saved_model(spark, store):
    users = make_model_with_offset(spark, 0).users
    write_parquet(users, f"{store.folder}/user_factors.parquet/run_id=half")
    with pytest.raises(LookupError, match="half"):
        store.load("half")


def test_select_best_logs_and_promotes_best_run(spark, ratings_path, store):
    for run_id, offset in {"a": 2, "b": 1, "c": -1}.items():
        store.save(make_model_with_offset(spark, offset), run_id)
    promotion.select_best(spark, ratings_path, store.folder)
    selections_df = spark.read.parquet(f"{store.folder}/selections/*").select(
        "run_id", "rmse", "is_best"
    )
    assert_rows_equal(
        selections_df, [("a", 2.0, False), ("b", 1.0, True), ("c", 1.0, False)]
    )
    assert store.best_run_id() == "b"


def test_retrain_compares_against_last_promoted_run(spark, ratings_path, store):
    for run_id, offset in {"shelved": 0, "serving": 3}.items():
        store.save(make_model_with_offset(spark, offset), run_id)
    with pytest.raises(LookupError, match="handed on"):
        promotion.retrain(spark, ratings_path, store.folder)
    store.hand_on("serving")

    assert promotion.retrain(spark, ratings_path, store.folder, rank=2).stored_rmse == 3
    assert (
        store.load(store.best_run_id()).rank == 2 and store.best_run_id() != "serving"
    )


def test_imported_models_match_mllib_recommendations(spark, ratings, store, tmp_path):
    als_model = ALS(
        userCol="user_id", itemCol="movie_id", rank=3, maxIter=2, seed=1
    ).fit(ratings)
    mllib_recs = dict(collect_rows(als_model.recommendForAllUsers(3)))
    for run_id, model in {
        "plain": als_model,
        "wrapped": PipelineModel([als_model]),
    }.items():
        model.save(str(tmp_path / run_id))
        import_model(spark, str(tmp_path / run_id), store.folder, run_id)
        actual_recs = collect_lists_by_id(recommend(store.load(run_id), 3))
        assert actual_recs.keys() == mllib_recs.keys()
        for user, recs in actual_recs.items():
            expected = [score for _, score in mllib_recs[user]]
            assert [score for _, score in recs] == pytest.approx(expected, rel=1e-5)


def test_cli_lists_and_runs_queries(spark, small_data, tmp_path, capsys):
    cli.main(["queries"])
    query_names = [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert query_names == list(get_named_queries())
    options = [
        "--name=table_profile",
        f"--data-dir={small_data}",
        f"--output-path={tmp_path}",
    ]
    cli.main(["query", *options])
    assert spark.read.parquet(str(tmp_path)).count() == 12


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert (
        exc_info.value.code == 0
        and f"usage: starloom {command}" in capsys.readouterr().out
    )
