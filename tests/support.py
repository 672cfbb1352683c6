"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from quillmesh.learning.text_classifier import (
    TextClassifier,
    build_tokenizer_stages,
    train_text_classifier,
)
from quillmesh.sources.schemas import TABLES


def get_data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, such as "sf0.01"."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so later scans do not need Python workers."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_text_classifier(
    spark: SparkSession, examples: Iterable[tuple[str, str]]
) -> TextClassifier:
    """Train a classifier on (text, label) pairs, with "the" as the only stop word."""
    labelled_df = table(spark, examples, "text string, label string")
    param_grid = {"buckets": (1000,), "regularisation": (0.001,)}
    return train_text_classifier(
        labelled_df, build_tokenizer_stages(["the"]), param_grid
    )[0]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls last."""
    return _sort_rows(tuple(row) for row in df.collect())


def write_file(path: Path, text: str) -> str:
    """Write text without newline translation and return the path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def to_csv_text(rows: Iterable[Iterable], line_terminator: str = "\n") -> str:
    """Format rows as CSV, quoting every string and writing nulls as empty fields."""

    def format_field(value: object) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return "".join(",".join(map(format_field, row)) + line_terminator for row in rows)


def read_report_lines(report_dir: Path) -> list[str]:
    """Read the lines of a text report from its part files in filename order."""
    return "".join(
        part.read_text() for part in sorted(report_dir.glob("part-*"))
    ).splitlines()


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_roc_auc(is_positive: Iterable[bool], scores: Iterable[float]) -> float:
    """The area under the ROC curve, by comparing every positive row with every negative one."""
    is_positive = np.asarray(is_positive, dtype=bool)
    scores = np.asarray(scores)
    return (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _rows(result: pa.Table) -> list[tuple]:
    return _sort_rows(
        zip(*(column.to_pylist() for column in result.columns), strict=True)
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``actual`` matches the SQL result's columns and rows, ignoring row order."""
    expected = pa.table(connection.sql(sql))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_rows(actual), _rows(expected), strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def started(
    queries: Iterable[Callable[[SparkSession, str], DataFrame]],
    spark: SparkSession,
    data_dir: str,
) -> Iterator[dict[Callable, Future[pa.Table]]]:
    """Run queries concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(query: Callable[[SparkSession, str], DataFrame]) -> pa.Table:
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    try:
        yield {query: pool.submit(run_query, query) for query in queries}
    finally:
        pool.shutdown(cancel_futures=True)
