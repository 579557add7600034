"""Shared fixtures: a local SparkSession, provided datasets (small, medium, dirty), and edge-case and empty ones."""

import os

import pytest

from tallyframe.models import count_tables
from tallyframe.operators import joins, nearest, ordering
from tallyframe.session import build_session
from tallyframe.sources.tables import Table
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_table


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyframe-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def gappy_dir():
    """Return the directory of provided tables with injected nulls and duplicates."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return (
        folder
        if os.path.isdir(folder)
        else pytest.skip("TEST_DATA_DIR has no folder named odd.")
    )


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    for table, rows in EDGE_CASE_ROWS.items():
        write_table(table, rows, table.path(folder))
    return folder


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in EDGE_CASE_ROWS:
        write_table(table, [], table.path(folder))
    return folder


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the medium and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(ordering, "MAX_SLICE_ROWS", 0)
    monkeypatch.setattr(ordering, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(nearest, "MAX_INLINE_CANDIDATES", 0)
    monkeypatch.setattr(count_tables, "MAX_INLINE_CATEGORIES", 10)


@pytest.fixture
def count_scans(spark, monkeypatch):
    """Return a factory for accumulators that count a table's subsequent read tasks (one per scan for small tables)."""

    def track_scans(target_table: Table):
        scan_count = spark.sparkContext.accumulator(0)
        original_read = Table.read

        def record_scan(batches):
            scan_count.add(1)
            return batches

        def instrumented_read(table, *args):
            df = original_read(table, *args)
            return (
                df.mapInArrow(record_scan, df.schema) if table == target_table else df
            )

        monkeypatch.setattr(Table, "read", instrumented_read)
        return scan_count

    return track_scans
