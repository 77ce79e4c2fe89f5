"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import random
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from coplay.limits import BROADCAST_BYTES, TASK_ROWS, TILE_SIDE

# Limits that force a few hundred rows through the code paths for data too large for one task or a broadcast.
TINY_LIMITS = {
    BROADCAST_BYTES.key: 0,
    TASK_ROWS.key: 100,
    TILE_SIDE.key: 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# IDs that must stay distinct, even if they differ only in case, whitespace, leading zeros or Unicode form.
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "007",
    "7",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f3ae",
]


def to_arrow_table(values, schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in values],
        to_arrow_schema(schema),
    )


def frame(spark, values, schema):
    return spark.createDataFrame(to_arrow_table(values, schema), schema)


def write_rows(path, values, schema) -> None:
    pq.write_table(to_arrow_table(values, schema), path)


def rows(result, *columns) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    records = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_as_dict(result, *columns) -> dict:
    """Return the last column keyed by the preceding columns (a tuple if there are several). Keys must be unique."""
    records = rows(result, *columns)
    values = {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in records}
    assert len(values) == len(records)
    return values


def to_triples(values: dict) -> list[tuple]:
    return [(*key, value) for key, value in values.items()]


def make_play_row(
    user,
    game,
    playtime=100,
    opens=1,
    ymd="2018-12-05",
    uploaded_at=datetime(2018, 12, 6),
) -> tuple:
    return user, game, playtime, opens, ymd, uploaded_at


def generate_skewed_ratings(seed: int = 0, users: int = 70, games: int = 60) -> dict:
    """Generate ratings keyed by (user, game), where one user rates most games and most users rate one game."""
    rng = random.Random(seed)
    catalogue = EDGE_CASE_IDS + [
        f"game{index}" for index in range(games - len(EDGE_CASE_IDS))
    ]
    games_by_user = {
        user: rng.sample(catalogue, rng.randint(1, 4))
        for user in [*EDGE_CASE_IDS, *map("u{}".format, range(users))]
    }
    games_by_user = {
        user: [*game_ids, "game0"] if rng.random() < 0.8 else game_ids
        for user, game_ids in games_by_user.items()
    }
    games_by_user["shared"] = rng.sample(catalogue, games - 5)
    return {
        (user, game): rng.randint(-2, 10) / 2
        for user, game_ids in games_by_user.items()
        for game in game_ids
    }


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats use a tolerance, as summation order varies."""
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-10, atol=1e-13, err_msg=name
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            mismatch_index = next(
                (index for index, (left, right) in enumerate(pairs) if left != right),
                None,
            )
            assert (
                mismatch_index is None
            ), f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"


def _describe_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    return [
        (f.name, f"{f.type.value_type}[]" if pa.types.is_list(f.type) else str(f.type))
        for f in schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = {}
    for field in sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    ):
        if not pa.types.is_list(field.type):
            sort_keys[field.name] = table[field.name]
        elif field.type.value_type == pa.string():
            sort_keys[field.name] = pc.binary_join(
                table[field.name].cast(pa.list_(pa.string())), "\n"
            )
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
