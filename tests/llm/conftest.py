from itertools import count

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def load(spark, tmp_path_factory):
    """Return a factory that builds a DataFrame from tuples, with extra columns to test for name collisions."""
    data_dir = tmp_path_factory.mktemp("corpora")
    counter = count()

    def create_df(rows, columns="doc_id text"):
        return spark.read.parquet(
            corpus.write(
                data_dir,
                f"table{next(counter)}",
                corpus.make_table_with_conflicting_columns(rows, columns),
            )
        )

    return create_df
