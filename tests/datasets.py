"""Generators for small test datasets. All rows, profiles and malformed lines are synthetic."""

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_VECTOR = pa.list_(pa.float32())
SCHEMAS = {
    "ratings": {"user_id": _LONG, "movie_id": _LONG, "rating": _INT, "rated_at": _LONG},
    "movies": {"movie_id": _LONG, "title": _TEXT, "genres": _TEXT},
    "users": {
        "user_id": _LONG,
        "gender": _TEXT,
        "age": _INT,
        "occupation": _INT,
        "zip_code": _TEXT,
    },
    "rating_lines": {"line_id": _LONG, "received_at": _LONG, "raw_line": _TEXT},
    "movie_lines": {"line_id": _LONG, "raw_line": _TEXT},
    "user_lines": {"line_id": _LONG, "raw_line": _TEXT},
    "user_factors": {"user_id": _LONG, "run_id": _TEXT, "features": _VECTOR},
    "movie_factors": {"movie_id": _LONG, "run_id": _TEXT, "features": _VECTOR},
}

START_TIMESTAMP = 1_700_000_000
SECONDS_PER_DAY = 86_400
USER_IDS = [-(2**63), -5, 0, *range(1, 45), 2**31, 2**32 + 1, 2**53 + 1, 2**63 - 1]
MOVIE_IDS = [-(2**63), -1, 0, *range(1, 55), 2**31, 2**32 + 1, 2**53 + 1, 2**63 - 1]

TITLES = [
    "Plain Lantern (1995)",
    "No Year",
    "Twice (1990) (1991)",
    "(2002) Leading Year",
    "(1984)",
    "Tabbed \t\x0b(1977)",
    "Hard (2013)",
    "Five Digits (12345)",
    "Other Digits (١٩٩٥)",
    "Zero (0007)",
    '"Quoted", with \\ and , (2001) Recut',
    " Padded (2000) ",
    "\U0001f39e Reel (2017)",
    "～ Wave (2017)",
    "#Hash",
    "",
    None,
]
GENRE_LISTS = [
    "Drama",
    "Comedy",
    "Drama|Comedy",
    "Action|Drama|Sport",
    "Action|Comedy",
    "Drama|Drama",
    "drama| Comedy",
    "Horror|",
    "|",
    "",
    None,
]
EDGE_CASE_RATING_LINES = [
    "",
    "   ",
    "::::::",
    "user_id::movie_id::rating::rated_at",
    "1,2,3,1700000000",
    "1::2",
    "::2::3::1700000000",
    "1::::3::1700000000",
    "1::2::::1700000000",
    "1::2::3::",
    "1::2::3::1700000000::surplus",
    "1:::2::3::1700000000",
    "1:: 2 ::3::1700000000",
    "1::2::4.0::1700000000",
    "1::2::٤::1700000000",
    "1::2::4::1700000001",
    "+1::002::+04::01700000001",
    "1::2::4294967300::1700000000",
    "9223372036854775808::2::3::1700000000",
    "1::2::-1::1700000000",
    "1::2::10::1700000000",
    "1::3::3::0",
    "1::4::3::4000000000",
    "1::5::3::4000000001",
    "1::6::3::1700000000000",
]


def write(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write a dataset as one Parquet file per table. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with extreme ids, nulls, duplicates, ties and malformed lines.

    The ratings are skewed: a third of them are duplicates of a single row.
    """
    rng = random.Random(seed)
    ratings = _ratings(rng)
    users = [
        _generate_profile(rng, user)
        for user in [*USER_IDS[:-6], *USER_IDS[-3:], 3, 3, 4, 77, None]
    ]
    movies = [
        _generate_movie(rng, movie)
        for movie in [*MOVIE_IDS[:-8], *MOVIE_IDS[-3:], 5, 6, 88, None]
    ]
    return {
        "ratings": ratings,
        "movies": [
            *movies,
            *movies[:3],
            (89, "Never Sorted (1950)", None),
            (None, None, "Drama"),
        ],
        "users": users + users[:3],
        "rating_lines": _generate_rating_lines(rng, ratings),
        "movie_lines": _add_line_ids(
            [
                _format_line(_generate_movie(rng, movie))
                for movie in [*MOVIE_IDS[::2], 0, 0, 99, None]
            ]
            + [
                "",
                "x::Bad Id (2001)::Drama",
                "9::Short",
                "11::A::B (2003)::C",
                "89::Now::Drama",
            ]
        ),
        "user_lines": _add_line_ids(
            [
                _format_line(_generate_profile(rng, user))
                for user in [*USER_IDS[::2], 0, 0, 99, None]
            ]
            + [_format_line(profile) for profile in users[:9]]
            + [
                "",
                "x::::y::z::w",
                "  ::  ::::::",
                "21:: F ::25::3::00417",
                "23::M::1::2::3-4::5",
            ]
        ),
        "user_factors": _factors(
            rng, [*USER_IDS[:30], *USER_IDS[-4:], 555], "users-only"
        ),
        "movie_factors": _factors(
            rng, [*MOVIE_IDS[:40], *MOVIE_IDS[-5:], 666], "movies-only"
        ),
    }


def _ratings(rng: random.Random) -> list[tuple]:
    def random_timestamp() -> int:
        day = rng.choice([0, 1, 7, 8, 28, 29, 120])
        return (
            START_TIMESTAMP
            + day * SECONDS_PER_DAY
            + rng.randrange(6) * 900
            + rng.randrange(3)
        )

    rows = [
        (user, movie, rng.choice([1, 2, 3, 4, 4, 5]), random_timestamp())
        for user in USER_IDS
        for movie in rng.sample(MOVIE_IDS, rng.choice([3, 19, 20, 21, 25, 30]))
    ]
    rows += [(1, movie, 4, random_timestamp()) for movie in [*MOVIE_IDS, 666]]
    rows += [
        (user, movie, rng.randint(1, 5), random_timestamp())
        for user, movie, *_ in rows[::9]
    ]
    rows += [
        (user, movie, rng.randint(1, 5), rated_at)
        for user, movie, _, rated_at in rows[::23]
    ]
    rows += [(user, movie, rating, None) for user, movie, rating, _ in rows[::31]]
    rows += [
        (700, 800, 5, random_timestamp()),
        (701, 800, None, None),
        (702, 700, -3, 5),
        (703, 5, 2, None),
    ]
    for column, values in enumerate(
        [
            [None],
            [None],
            [None, -1, 0, 6, 10],
            [None, -5, 0, 1, 4_000_000_000, START_TIMESTAMP * 1000],
        ]
    ):
        for value in values * 3:
            row = rng.choice(rows)
            rows.append((*row[:column], value, *row[column + 1 :]))
    rows += [(2, 3, 5, START_TIMESTAMP + 5)] * (len(rows) // 2) + [
        (None, None, None, None)
    ] * 2
    rng.shuffle(rows)
    return rows


def _generate_rating_lines(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    now = START_TIMESTAMP + 150 * SECONDS_PER_DAY
    new_ratings = [
        (
            user,
            rng.choice([*MOVIE_IDS, 99]),
            rng.randint(1, 5),
            now + rng.randrange(-3, 4) * SECONDS_PER_DAY,
        )
        for user in [*USER_IDS[::2], 1, 99] * 12
    ]
    lines = [
        _format_line(row)
        for row in new_ratings
        + new_ratings[:20]
        + [new_ratings[0]] * 150
        + ratings[:60]
    ]
    lines += EDGE_CASE_RATING_LINES
    rng.shuffle(lines)
    return [
        (3 * i, now + rng.randrange(4) * SECONDS_PER_DAY, line)
        for i, line in enumerate(lines)
    ]


def _factors(rng: random.Random, ids: list[int], unmatched_run_id: str) -> list[tuple]:
    """Generate low-cardinality vectors so that many scores tie, including duplicates and zeros."""
    rows = []
    for run_id, rank in {"run1": 2, "run2": 3, "run4": 4, unmatched_run_id: 2}.items():
        vectors = [[rng.randint(-2, 4) / 2 for _ in range(rank)] for _ in ids]
        vectors[2], vectors[5], vectors[6] = (
            [0.0] * rank,
            vectors[4],
            [2 * x for x in vectors[4]],
        )
        rows += [(key, run_id, vector) for key, vector in zip(ids, vectors)]
    return rows


def _generate_movie(rng: random.Random, movie_id: int | None) -> tuple:
    return movie_id, rng.choice(TITLES), rng.choice(GENRE_LISTS)


def _generate_profile(rng: random.Random, user_id: int | None) -> tuple:
    return (
        user_id,
        rng.choice(["F", "M", "M", "f", "", None]),
        rng.choice([18, 25, 25, -1, None]),
        rng.choice([0, 7, None]),
        rng.choice(["00417", "00417-0001", "QU40 409", None]),
    )


def _format_line(values: tuple) -> str:
    return "::".join("" if value is None else str(value) for value in values)


def _add_line_ids(lines: list[str]) -> list[tuple]:
    return list(enumerate(lines, start=10))
