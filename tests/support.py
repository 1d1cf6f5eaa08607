"""Helpers for comparing results against DuckDB and pure-Python reference implementations."""

import math
import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def data_folder(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(root, scale))


def synthetic_documents() -> list[tuple[str, str]]:
    """Generate Zipf-distributed documents, including duplicates and one multi-row document."""
    rng = random.Random(0)
    words = [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(40)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.choice([4, 30, 90])))
        for _ in range(60)
    ]
    documents = [(f"d{i}", text) for i, text in enumerate(texts + texts[:1] * 5)]
    return documents + [("pieces", text) for text in texts[:6]]


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(conn.sql(sql))


def table_to_rows(table: pa.Table | DataFrame) -> list[tuple]:
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match as multisets, comparing floats to nine significant digits."""
    actual_rows = sorted(map(_split_floats, actual))
    expected_rows = sorted(map(_split_floats, expected))
    for (actual_key, actual_floats), (expected_key, expected_floats) in zip(
        actual_rows, expected_rows
    ):
        assert actual_key == expected_key, f"found {actual_key}, wanted {expected_key}"
        for actual_value, expected_value in zip(actual_floats, expected_floats):
            is_close = math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
            )
            assert (
                is_close
            ), f"found {actual_value}, wanted {expected_value} in {actual_key}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_integer(expected_field.type) or pa.types.is_floating(
            expected_field.type
        ):
            assert (
                field.type == expected_field.type
            ), f"{field.name} is {field.type}, not {expected_field.type}"
    assert_same_rows(table_to_rows(actual), table_to_rows(expected))


def read_output_lines(folder: Path) -> list[str]:
    """Return the lines of an output folder's part files, in file name order."""
    text = b"".join(
        part.read_bytes() for part in sorted(folder.glob("part-*"))
    ).decode()
    assert text == "" or text.endswith("\n")
    return text.split("\n")[:-1]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _split_floats(row: tuple) -> tuple[str, list[float]]:
    """Return the row as a string key with its floats masked, along with the extracted floats."""
    floats = []

    def mask_floats(value):
        if isinstance(value, float):
            floats.append(value)
            return float
        if isinstance(value, dict):
            value = list(value.values())
        return (
            [mask_floats(item) for item in value]
            if isinstance(value, (list, tuple))
            else value
        )

    return (
        str([str(item) if item is not None else None for item in mask_floats(row)]),
        floats,
    )
