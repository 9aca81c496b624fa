import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse import build_session
from tests.feeds import edge_case_rows, worked_example_rows, write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def trading_year() -> str:
    """Return the path to one year of retail feeds, about 50,000 rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small edge-case feeds with ties, nulls, duplicates and malformed values."""
    next_year_rows = edge_case_rows(seed=8)["retail_sales"]
    return write_feeds(
        tmp_path_factory.mktemp("awkward"),
        **edge_case_rows(),
        next_year_sales=next_year_rows
    )


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory) -> str:
    """Write feeds for three vendors whose expected results were computed by hand."""
    return write_feeds(tmp_path_factory.mktemp("worked"), **worked_example_rows())


@pytest.fixture(scope="session")
def no_lines(tmp_path_factory) -> str:
    """Write all six feeds with no rows."""
    return write_feeds(tmp_path_factory.mktemp("empty"))
