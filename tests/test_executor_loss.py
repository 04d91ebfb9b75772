"""Results must not depend on executor-local state."""

import pytest
from pyspark.sql import DataFrameWriter

from aislewatch.plans import catalog
from tests.compare import assert_matches_sql


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when their executors are lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "buyer_total_changelog",
        "user_spend_deciles",
        "drop_resent_events_stream",
        "buyer_totals_stream",
    ],
)
def test_recovers_from_executor_loss_before_each_write_and_final_read(
    spark, data_root, monkeypatch, name
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    job = catalog.discover_jobs()[name]
    data_dir = data_root / "sf0.001"
    result_df = job(spark, str(data_dir))
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, data_dir, catalog.get_job_sql(job))
