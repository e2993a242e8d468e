"""Small synthetic input tables covering edge cases that commonly break jobs."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.sources.schemas import TABLE_SCHEMAS
from halfstar.sources.tables import table_path

SECONDS_PER_DAY = 86400
FEED_START = 1704067200
BIG_ID = 900_000_000_000_000_001


def write_table(data_dir: str, name: str, rows: list[tuple]) -> None:
    records = [dict(zip(TABLE_SCHEMAS[name].names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name])),
        table_path(data_dir, name),
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_table(str(folder), name, tables.get(name, []))
    return str(folder)


def make_event(
    event_id, user_id, movie_id, rating, at, received=None, kind="rate"
) -> tuple:
    """Build a rating event row. ``at`` (event time) and ``received`` (arrival time) are seconds since ``FEED_START``."""
    arrival_time = datetime.fromtimestamp(
        FEED_START + (at if received is None else received), UTC
    )
    return event_id, user_id, movie_id, rating, FEED_START + at, kind, arrival_time


EDGE_CASE_MOVIES = [
    (1, '"Quoted" Tale, The (1998)', "Drama|Comedy"),
    (2, "Port (Le Port) (1990)", " comedy | DRAMA|drama||"),
    (3, "No year", ""),
    (4, "Gate 1234", None),
    (5, None, "Spy"),
    (6, "", "(none)"),
    (7, "Trailing space (2001) ", "Spy|"),
    (8, "\U0001f3ac 映画 \\ (2030)", "Ünï|Spy"),
    (9, "12", "it's|a\\b"),
    (10, "Wide digits (１９９９)", "Drama"),
    (11, "Signed (-199)", "Drama"),
    (12, "Padded ( 99 )", "Drama"),
    (13, "Next line (199\u0085)", "Drama"),
    (BIG_ID, "Long " * 500 + "(1975)", "Comedy"),
]

EDGE_CASE_RATING_LINES = [
    "",
    "user::movie::rating::time",
    " 1 :: 2 :: 3 :: 4 ",
    "001::02::03.00::0004",
    "1::2::3",
    "1::2::3::4::",
    "1:::2::3::4",
    '"1::2::3::4"',
    "1::２::3::4",
    "1::2::3,5::4",
    "1::2::NaN::4",
    "1::2::5.5::x",
    "1::2::.5::4",
    "1::2::3.::4",
    "1::2::0.49::4",
    "1::2::3::-1",
    "1::2::3::12345678901",
    "1::2::3::4\r",
    "1::2::3::4 ",
    "\t1::2::3::4",
    "\ufeff1::2::3::4",
    "1234567890123456789::2::3::4",
    f"{BIG_ID}::{BIG_ID}::5::9999999999",
]

EDGE_CASE_MOVIE_LINES = [
    "",
    "id::title::genres",
    " 2 ::Port, corrected (1991)::A::B",
    "x7::Bad id::Spy",
    "3",
    "77::New",
]
EDGE_CASE_MOVIE_LINES += ["\ufeff78::Marked::Spy"]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls, invalid timestamps, 64-bit IDs and a long chain in the user-movie graph.

    A third of the ratings are duplicates of a single row.
    """
    rng = random.Random(7)
    genres = ["Drama", "Comedy", "Spy", "Space", "Sport"]
    movies = EDGE_CASE_MOVIES + [
        (
            movie_id,
            f"Movie {movie_id} ({rng.randint(1995, 2020)})",
            "|".join(rng.sample(genres, rng.randint(1, 3))),
        )
        for movie_id in range(14, 50)
    ]
    movie_ids = [movie[0] for movie in movies[:-3]] + [77, 78]
    user_ids = [*range(1, 60), BIG_ID, -5]

    def sample_rating() -> float:
        return rng.choice([0.5, 1, 2, 2.5, 3, 3, 3.5, 3.75, 4, 4, 4.5, 5])

    def make_rating_row() -> tuple:
        user = rng.choice(user_ids[: rng.choice([8, len(user_ids)])])
        has_invalid_rating = rng.random() < 0.04
        has_invalid_ts = rng.random() < 0.04
        rating = (
            rng.choice([None, -1.0, 0.0, 45.0])
            if has_invalid_rating
            else sample_rating()
        )
        ts = (
            rng.choice([None, -1, 0, 946684799])
            if has_invalid_ts
            else rng.randint(1_600_000_000, 1_685_000_000)
        )
        return user, rng.choice(movie_ids), rating, ts

    ratings = [make_rating_row() for _ in range(900)]
    ratings += rng.sample(ratings, 60)
    ratings += [
        (user, movie, sample_rating(), ts)
        for user, movie, _, ts in rng.sample(ratings, 60)
    ]
    chain_movie_ids = rng.sample(range(1000, 1040), 40)
    ratings += [
        (
            2000 + i // 2,
            chain_movie_ids[(i + 1) // 2],
            sample_rating(),
            1_650_000_000 + i,
        )
        for i in range(78)
    ]
    ratings += [(3, 2, 4.0, 1_650_000_000)] * 550
    rng.shuffle(ratings)

    events, requests = [], []
    for record_id in range(1, 500):
        user = rng.choice([1, 2, 3, BIG_ID, 5000, 5001, None])
        movie = rng.choice([*movie_ids[:14], 9999])
        event_time = rng.randint(0, 20) * SECONDS_PER_DAY + rng.choice(
            [0, 0, 1, 1800, 3600, 3601, 5400, SECONDS_PER_DAY - 1]
        )
        delay = rng.choice(
            [
                0,
                0,
                0,
                0.5,
                2 * SECONDS_PER_DAY,
                5 * SECONDS_PER_DAY,
                7 * SECONDS_PER_DAY,
                7 * SECONDS_PER_DAY + 0.5,
                30 * SECONDS_PER_DAY,
                -3 * SECONDS_PER_DAY,
            ]
        )
        event_type = rng.choice(
            ["rate"] * 12 + ["retract", "retract", "RATE", "skip", None]
        )
        events.append(
            make_event(
                record_id,
                user,
                movie,
                rng.choice([sample_rating()] * 15 + [None, 7.0]),
                event_time,
                event_time + delay,
                event_type,
            )
        )
        requests.append(
            (
                record_id,
                user,
                movie,
                FEED_START
                + event_time
                - rng.choice([-1, 0, 60, SECONDS_PER_DAY, SECONDS_PER_DAY + 1]),
            )
        )
    events += (
        rng.sample(events, 40) + [make_event(500, 1, 1, 4.0, 9 * SECONDS_PER_DAY)] * 250
    )
    rng.shuffle(events)

    rating_lines = EDGE_CASE_RATING_LINES + [
        "::".join(map(str, row)) for row in ratings
    ]
    movie_lines = [
        "::".join("" if field is None else str(field) for field in movie)
        for movie in movies[:-5]
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "rating_lines": [
            (i, rng.choice(["a.dat", "_b +%20=/ü.dat", "007"]), line)
            for i, line in enumerate(rating_lines)
        ],
        "movie_lines": list(enumerate(movie_lines + EDGE_CASE_MOVIE_LINES, start=1))[
            ::-1
        ],
        "rating_events": events,
        "score_requests": requests,
    }
