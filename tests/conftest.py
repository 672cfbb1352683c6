"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from quillmesh.operators.lexicon import Lexicon
from quillmesh.session import build_session
from quillmesh.sources.schemas import TABLES
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def spark():
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("quillmesh tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcasts disabled, so joins shuffle as on large data.

    Its time zone is UTC+05:45, to expose any dependence on the session time zone.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


def _write_tables(data_dir, rows_by_table) -> str:
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return _write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return _write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def lexicon(spark, odd_tables) -> Lexicon:
    return Lexicon.load(spark, odd_tables)
