"""Tests for raw text, CSV, small-file I/O and scratch storage. All test data is synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.operators.catalog import clean_movies
from starloom.sources import delimited, files, schemas, scratch
from starloom.sources.snapshots import SnapshotTable
from starloom.sources.tables import publish, create_local_df
from tests.helpers import assert_rows_equal, configured, collect_rows


def make_lines_df(spark, lines):
    return create_local_df(spark, [(line,) for line in lines], "raw_line string")


def read_integer(text, bits):
    digits = text[1:] if text[:1] in ("+", "-") else text
    if not (digits.isascii() and digits.isdigit()):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


BOUNDARY_INT_STRATEGY = st.builds(
    lambda sign, bits, offset: f"{sign}{2**bits + offset}",
    st.sampled_from(["", "+", "-", "000"]),
    st.sampled_from([31, 63]),
    st.integers(-1, 1),
)
FIELD_STRATEGY = BOUNDARY_INT_STRATEGY | st.text("0123456789+-.: \te٤ ", max_size=4)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(FIELD_STRATEGY, max_size=5).map("::".join), min_size=30, max_size=60
    )
)
def test_rating_line_parsing_matches_python_reference(spark, lines):
    padded_fields = [[*line.split("::"), "", "", ""] for line in lines]
    records = [
        tuple(map(read_integer, fields, (64, 64, 32, 64))) for fields in padded_fields
    ]
    parsed_df = delimited.parse_lines(
        make_lines_df(spark, lines), delimited.RATING_FIELDS
    )
    assert_rows_equal(
        parsed_df, [record for record in records if record != (None,) * 4]
    )


def test_parses_and_cleans_movie_lines(spark):
    expected_by_line = {
        "1::Tin Harbor (1995)::Family|Comedy": [
            (1, "Tin Harbor", "Family", "1995"),
            (1, "Tin Harbor", "Comedy", "1995"),
        ],
        "2::Nine (N9ne) (1996)::Crime": [(2, "Nine (N9ne)", "Crime", "1996")],
        "3::1921 (1984)::Drama": [(3, "1921", "Drama", "1984")],
        "4::Twice (1990) (1991)::War|": [
            (4, "Twice", "War", "1990"),
            (4, "Twice", "", "1990"),
        ],
        "5::No Genres (2000)::": [],
        "6::No Year::Drama": [(6, "No Year", "Drama", "")],
        '7::"Quoted" x (1999)::Drama': [(7, '"Quoted" x', "Drama", "1999")],
        "8:: Padded (2000) :: Drama ": [(8, "Padded", "Drama", "2000")],
        "9::::Drama": [(9, None, "Drama", None)],
        "abc::Bad Id (2001)::Drama": [(None, "Bad Id", "Drama", "2001")],
        "10::(2002) Lead::War": [(10, " Lead", "War", "2002")],
        "11::Extra (2003)::A::B": [(11, "Extra", "A", "2003")],
        "": [],
    }
    movies_df = delimited.parse_lines(
        make_lines_df(spark, expected_by_line), delimited.MOVIE_FIELDS
    )
    assert_rows_equal(
        clean_movies(movies_df),
        [row for rows in expected_by_line.values() for row in rows],
    )


def test_clean_movies_can_keep_null_genres_and_cast_year(spark):
    movies_df = create_local_df(
        spark, [(1, "A (1999)", None), (2, "B", "War")], schemas.MOVIES
    )
    cleaned_df = clean_movies(movies_df, keep_missing=True, year_as_int=True)
    assert_rows_equal(cleaned_df, [(1, "A", None, 1999), (2, "B", "War", None)])


def test_delimiter_is_not_treated_as_regex(spark):
    parsed_df = delimited.parse_lines(
        make_lines_df(spark, ["1|2|3|4"]), delimited.RATING_FIELDS, "|"
    )
    assert_rows_equal(parsed_df, [(1, 2, 3, 4)])


def test_reads_latin1_file_with_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "movies.dat"
    path.write_bytes("1::Café::A\r\n\r\n2::Größe::B".encode("latin-1"))
    lines_df = delimited.read_lines(spark, str(path), "ISO-8859-1")
    assert_rows_equal(lines_df, [("1::Café::A",), ("",), ("2::Größe::B",)])


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    path = tmp_path / "users.dat"
    lines = [str(number) for number in range(3000)]
    path.write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_df = delimited.read_numbered_lines(spark, str(path))
        assert delimited.read_lines(spark, str(path)).rdd.getNumPartitions() > 5
        assert [line for _, line in sorted(collect_rows(numbered_df))] == lines


def test_read_numbered_lines_rejects_multiple_files(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text("1")
    with pytest.raises(ValueError, match="single file"):
        delimited.read_numbered_lines(spark, str(tmp_path))


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip_preserves_strings(spark, tmp_path, header):
    titles = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "a\\",
        '\\"',
        "a\nb",
        "\t",
        "#",
        "null",
        "🎞",
    ]
    rows = [(title, number) for number, title in enumerate(titles)] + [(None, None)]
    df = create_local_df(spark, rows, "title string, number int")
    assert_rows_equal(publish(df, str(tmp_path / "out"), "csv", header), rows)


def test_publish_rejects_unknown_file_format(spark, tmp_path):
    with pytest.raises(ValueError, match="file format"):
        publish(spark.range(1), str(tmp_path / "out"), "xml")


def test_write_text_overwrites_file_and_leaves_no_temp_files(spark, tmp_path):
    path = str(tmp_path / "notes" / "run.txt")
    assert files.read_text(spark, path) is None
    for text in ("a longer first text", "né"):
        files.write_text(spark, path, text)
        assert files.read_text(spark, path) == text
    assert not list(tmp_path.rglob("*draft*"))


@pytest.mark.parametrize("name", ["", "..", "a/b", "a*"])
def test_rejects_unsafe_path_segments(name):
    with pytest.raises(ValueError, match="folder name"):
        files.validate_path_segment(name)


def test_scratch_data_is_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert all(
        str(checkpoint_dir) in path
        for path in scratch.stage(spark.range(3)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_uncommitted_snapshot_is_ignored_then_overwritten(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert table.apply("first", lambda _: spark.range(2))
    uncommitted_dir = tmp_path / "v00000001-second"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_bytes(b"cut off")
    assert_rows_equal(table.read(), [(0,), (1,)])

    assert table.apply("second", lambda df: df.selectExpr("id + 10 AS id"))
    assert not table.apply("second", lambda df: df.selectExpr("id + 10 AS id"))
    assert not table.apply("first", lambda _: spark.range(2))
    assert_rows_equal(table.read(), [(10,), (11,)])
