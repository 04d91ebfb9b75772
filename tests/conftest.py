import os
from itertools import count
from pathlib import Path

import pytest

from tests import shop
from tests.sessions import create_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared SparkSession. Its large, fractional-hour UTC offset exposes time zone dependencies in jobs."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = create_test_session(tmp_path_factory.mktemp("spark"), options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def frame(spark, tmp_path):
    """Return a factory that builds a DataFrame from rows of an input table (``shop_events`` by default)."""
    counter = count()

    def create_df(rows, table="shop_events"):
        return spark.read.parquet(
            str(shop.add_file(tmp_path / f"frame{next(counter)}", table, rows))
        )

    return create_df
