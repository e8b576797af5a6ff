"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import create_local_df

# Column names that operators use internally and that may also appear in their input.
CONFLICTING_COLUMNS = (
    "rank row place key first source score strength accepted grade kept keep_id group_size high "
    "low root host wrapper spans removed lines ids topic shard segment start unwanted_id _salt"
).split()

_SYLLABLES = "ba co di fu ga he ji ko lu ma né or pa qui ru sö te ul vi wa".split()


def words(n_words: int, seed: int) -> list[str]:
    """Generate random words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) pairs, with conflicting extra columns."""
    return with_conflicting_columns(
        create_local_df(spark, list(rows), "doc_id bigint, text string")
    )


def make_edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids."""
    return [
        (-(2**63), None),
        (-7, ""),
        (-6, " \t\r\n\v\f\n"),
        (-5, generate_text(120_000, 99)),
        (-4, "twice the same row"),
        (-4, "twice the same row"),
        (-3, "one id, first text"),
        (-3, "one id, second text"),
        (-2, "\x00 ÄÖ \U0001f600 x İ K z"),
        (None, "a row without an id"),
        (None, None),
    ]


def get_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null document id to its text, ordered by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in a corpus directory as tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
