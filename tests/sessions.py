"""SparkSession setup for tests."""

from pathlib import Path

from aislewatch.session import session_builder


def create_test_session(folder, config_overrides):
    """Create a local SparkSession tuned for many small jobs, with logging off and its files under ``folder``."""
    default_config = {
        "spark.driver.memory": "4g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.buffer.pageSize": "1m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
    }
    session = (
        session_builder()
        .master("local[*]")
        .config(map={**default_config, **config_overrides})
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session
