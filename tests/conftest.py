"""Fixtures shared by all tests."""

import itertools
import logging
import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.shops import ShopBuilder, build_edge_case_shop
from tillwise import build_session
from tillwise.operators import sizes, skew
from tillwise.sources.stored import StoredTable, TableVersion


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    spark_conf = {
        # Fail on accidental cross joins, which would otherwise go unnoticed on small test data.
        "spark.sql.crossJoin.enabled": "false",
        # Use a time zone with daylight saving time to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return build_edge_case_shop(tmp_path_factory.mktemp("awkward"), seed=1).write()


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return ShopBuilder(tmp_path_factory.mktemp("empty")).write()


@pytest.fixture
def shop(tmp_path_factory: pytest.TempPathFactory) -> ShopBuilder:
    """Return an empty ``ShopBuilder`` for the test to populate."""
    return ShopBuilder(tmp_path_factory.mktemp("shop"))


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force large-table code paths: never broadcast dimension tables, and treat frequent keys as hot keys."""
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_KEY_ROWS", 10)


@pytest.fixture
def stop_before_writing(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that fails one write to the named table just before commit, after ``skip`` commits."""
    original_commit = StoredTable._commit

    def inject_failure(name: str, skip: int = 0) -> None:
        attempts = itertools.count()

        def commit_or_fail(table: StoredTable, version: TableVersion) -> None:
            if table.path.endswith(f"/{name}") and next(attempts) == skip:
                raise InterruptedError("stopped by the test")
            original_commit(table, version)

        monkeypatch.setattr(StoredTable, "_commit", commit_or_fail)

    return inject_failure


@pytest.fixture
def folders_read(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that records the input directories of every ``StoredTable.read`` call."""
    input_dirs, original_read = [], StoredTable.read

    def read_and_record(
        table: StoredTable, *args: object, **kwargs: object
    ) -> DataFrame:
        df = original_read(table, *args, **kwargs)
        input_dirs.extend({file.rpartition("/")[0] for file in df.inputFiles()})
        return df

    monkeypatch.setattr(StoredTable, "read", read_and_record)
    return input_dirs


@pytest.fixture
def logged_figures(caplog: pytest.LogCaptureFixture) -> Callable[[], list[dict]]:
    """Return a function that lists the metrics logged by jobs during the test."""
    caplog.set_level(logging.INFO, logger="tillwise")
    return lambda: [
        record.figures for record in caplog.records if hasattr(record, "figures")
    ]
