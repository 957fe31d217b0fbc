"""Small tables of edge-case rows. All data here, including the corrupted lines, is synthetic."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from fitloom.plans.tables import SCHEMAS
from fitloom.sources.small_tables import create_arrow_table
from tests.support import INF, NAN, create_local_session

BAD_NUMBERS = [None, NAN, INF, -INF]

# Synthetic lines that are deliberately malformed.
BAD_LINES = [
    "",
    " \t",
    ",,,",
    "x,y",
    "# note",
    "1,,2",
    ",1",
    "1,2, ",
    '"1",2',
    "NaN,1",
    "Infinity",
    "1e999",
    "1;2",
    "0x1p3",
    "1d,2f",
    "1_000",
    "1 2",
    "1.2.3",
    ".",
    "+",
    "e5",
    "1e",
    "--1",
    "\N{FULLWIDTH DIGIT ONE},2",
    "\N{MINUS SIGN}1,2",
    "\N{NO-BREAK SPACE}1,2",
    "1,2\N{LINE SEPARATOR}",
]

# Transforms that turn the features and targets of a well-conditioned five-column problem into an edge case.
EDGE_CASE_PROBLEMS = {
    "one row": lambda x, y: (x[:1], y[:1]),
    "fewer rows than features": lambda x, y: (x[:3], y[:3]),
    "zero column": lambda x, y: (x * [1, 1, 0, 1, 1], y),
    "constant column": lambda x, y: (
        np.column_stack([x[:, :4], np.full(len(x), 0.3)]),
        y,
    ),
    "dependent column": lambda x, y: (
        np.column_stack([x[:, :4], x[:, 1] - 0.7 * x[:, 2]]),
        y,
    ),
    "mixed units": lambda x, y: (x * [1, 1e-6, 1e5, 1, 1], y),
    "large offset": lambda x, y: (x + [0, 1e5, 0, 0, 0], y),
    "large targets": lambda x, y: (x, y + 1e7),
    "steep slope": lambda x, y: (x, y + 1e7 * x[:, 2]),
}


def make_random_problem(
    n_rows: int, width: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [np.ones(n_rows), rng.normal(0, width**-0.5, (n_rows, width - 1))]
    )
    return x, x @ rng.normal(size=width) + rng.normal(0, 0.1, n_rows)


def make_edge_case_problem(name: str) -> tuple[np.ndarray, np.ndarray]:
    return EDGE_CASE_PROBLEMS[name](*make_random_problem(40, 5))


def write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as a Parquet file. Tables missing from ``rows_by_table`` are written empty."""
    create_local_session()
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def at(day_offset: float) -> dt.datetime:
    """Return the UTC timestamp ``day_offset`` days after the start of March 2025."""
    return dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(
        days=day_offset
    )


def make_bad_vectors(width: int) -> list[list | None]:
    non_finite_vectors = [[0.5] * (width - 1) + [value] for value in BAD_NUMBERS]
    return [
        None,
        [],
        [0.5] * (width - 1),
        [0.75] * (width + 1),
        [0.25] * 3000,
        [None] * width,
        *non_finite_vectors,
    ]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    rows = {**_make_example_tables(rng), **_make_point_tables(rng)}
    rows["feature_series"] = list(
        zip(range(-40, 200, 3), [*BAD_NUMBERS, *rng.random(40).round(1)])
    )
    rows["target_series"] = list(
        zip(range(2**40, 2**41, 5), [9.0, *BAD_NUMBERS, *rng.normal(5, 2, 35).round(1)])
    )
    rows["wide_examples"] = [
        (i, 1.0, vector) for i, vector in enumerate(make_bad_vectors(256))
    ] + [
        (100 + i, target, rng.normal(0, 0.05, 256))
        for i, target in enumerate([*BAD_NUMBERS, 1.0, -2.0, 0.5])
    ]
    rows["trial_weights"] = [
        (-1, [0.0] * 9),
        (2, rng.normal(size=9)),
        *enumerate(make_bad_vectors(9), 10),
    ]
    rows["train_settings"] = [
        (1, " SGD ", 7, None, None),
        (2, "AdaGrad", 9, 0.5, 0.9),
        (3, "sgd", 0, 1.0, 0.0),
        (4, "sgd", 40, 1e30, 0.9),
        (5, "sgd\t", 5, 0.1, 0.0),
        (6, "adagrad_standard", 5, 0.1, 0.0),
        (7, None, 5, 0.1, 0.0),
        (8, "sgd", None, 0.1, 0.0),
        (9, "sgd", -1, 0.1, 0.0),
        (10, "sgd", 5, NAN, 0.0),
        (11, "sgd", 5, 0.1, INF),
        (12, "sgd", 5, -0.1, -0.5),
    ]
    return {
        name: [table[i] for i in rng.permutation(len(table))]
        for name, table in rows.items()
    }


def make_repeated_edge_case_rows() -> dict[str, list[tuple]]:
    """Replicate the edge-case examples and blocks under new IDs, for queries that need a larger table."""
    rows = make_edge_case_rows()
    return {
        name: [(i * i - 500, *values) for i, (_, *values) in enumerate(rows[name] * 15)]
        for name in ("examples", "example_blocks")
    }


def _make_example_tables(rng: np.random.Generator) -> dict[str, list[tuple]]:
    def make_valid_payload() -> tuple[float, list[float]]:
        features = rng.random(8).round(2)
        return (
            float(features @ np.arange(-3, 5) - 2 + rng.normal(0, 0.3)),
            features.tolist(),
        )

    payloads = [make_valid_payload() for _ in range(60)] + [
        (40.0, [0.0, -0.0, *[0.5] * 6])
    ] * 3
    payloads += [(1.0, vector) for vector in make_bad_vectors(8)] + [
        (target, [0.5] * 8) for target in BAD_NUMBERS
    ]
    ids = [-(2**63), 2**63 - 1, *(rng.permutation(len(payloads) - 2) * 7 - 50).tolist()]
    sources = [9, -4, *[1, 1, 2, None] * len(payloads)]
    timestamps = [
        None,
        at(-30_000.25),
        at(1),
        at(1) - dt.timedelta(microseconds=1),
        at(2.6),
    ] * len(payloads)
    examples = [
        (*metadata, *payload)
        for *metadata, payload in zip(ids, sources, timestamps, payloads)
    ]

    # (example ID, day recorded, withdrawn, payload). Covers ties, null times, late corrections and invalid versions.
    versions = [
        (ids[2], 35, False, make_valid_payload()),
        (ids[3], None, False, make_valid_payload()),
        (ids[4], 33, True, (None, None)),
        (ids[5], 33, False, (1.0, [NAN] * 8)),
        (ids[6], 33, False, make_valid_payload()),
        (ids[7], 33, True, make_valid_payload()),
        (ids[-1], 33, False, make_valid_payload()),
        *((1000 + i, 31 + i / 7, False, make_valid_payload()) for i in range(20)),
        (2000, 32, False, (None, [0.5] * 8)),
        (ids[2], 34, True, (None, None)),
        (ids[3], None, False, make_valid_payload()),
        (ids[4], 32, False, make_valid_payload()),
        (ids[6], 33, False, make_valid_payload()),
        (ids[7], 36, False, make_valid_payload()),
    ]
    feed = [
        (i, example_id, 1, day and at(day), at(31 + i / 6), withdrawn, *payload)
        for i, (example_id, day, withdrawn, payload) in enumerate(versions)
    ]
    blocks = [
        tuple(zip(*payloads[start : start + 16]))
        for start in range(0, len(payloads), 16)
    ]
    blocks += [([], []), (None, [[0.5] * 8]), ([1.0], None), ([1.0, 2.0], [[0.5] * 8])]
    return {
        "examples": examples,
        "example_feed": feed + feed[:9] + feed[8:9] * 20,
        "example_blocks": [(i * 3, *block) for i, block in enumerate(blocks)],
    }


def _make_point_tables(rng: np.random.Generator) -> dict[str, list[tuple]]:
    low = [1.0] * 16
    high = [5.0] * 16
    far = [400.0] * 16
    vectors = [
        (center + rng.normal(size=16)).round(2).tolist()
        for center in [low] * 30 + [high] * 12
    ]
    # Add points equidistant from two centers, duplicates, an outlier and a singleton cluster.
    vectors += (
        [[3.0] * 16] * 2
        + [[0.0] * 16] * 3
        + [low] * 6
        + [[30.0] * 16, [-90.0] * 16]
        + make_bad_vectors(16)
    )
    sources = [5, *[1, 1, 2, None] * 10, 2, 3, 3, 4, 4, 4, *[1] * 30]
    timestamps = [
        None,
        at(0.2),
        at(1),
        at(1) - dt.timedelta(microseconds=1),
        at(-3),
    ] * len(vectors)
    points = [
        (
            i * 5 - 20,
            source,
            timestamp,
            at(rng.choice([0, 1, 2, 5]) + rng.random()),
            vector,
        )
        for i, (source, timestamp, vector) in enumerate(
            zip(sources, timestamps, vectors)
        )
    ]
    centers = [
        (7, low),
        (-2, high),
        (9, high),
        (3, far),
        (4, [-100.0] * 16),
        *enumerate(make_bad_vectors(16), 20),
    ]

    texts = [",".join(map(str, vector)) for vector in vectors[:45]]
    texts += [
        "\t+1.5 , .5,5.,-0,1E+1,007" + ",1e-1" * 10 + ",,",
        "1,2,3",
        ",".join(["1.5"] * 5000),
        *BAD_LINES,
    ]
    lines = [
        (9, 1, "a,b"),
        *((9, 2 + i, text) for i, text in enumerate(texts[:20])),
        (2**40, 1, ""),
    ]
    lines += [(10, 1 + 2 * i, text) for i, text in enumerate(texts[20:])]

    embeddings = [
        (i, rng.normal(i % 3, 1.5, 64).tolist(), [0, 5, -1, None][i % 4])
        for i in range(30)
    ]
    embeddings += [(100 + i, [0.25] * 64, 5) for i in range(20)]
    embeddings += [
        (200 + i, vector, 8) for i, vector in enumerate(make_bad_vectors(64))
    ]
    return {
        "points": points,
        "start_centers": centers,
        "point_lines": lines,
        "embeddings": embeddings,
    }
