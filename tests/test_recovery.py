"""Test that results can be recomputed after executor loss."""

import pytest
from pyspark.sql import SparkSession

from tests.compare import assert_matches_definition
from tillwise.catalog import discover_reports


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by dropping all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "customer_ltv_ranking",
        "product_affinity_groups",
        "revenue_restatement",
        "stream_visit_funnel",
    ],
)
def test_result_is_recomputed_after_executor_loss(spark, awkward_dir, name):
    result = discover_reports()[name](spark, awkward_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert_matches_definition(result, name, awkward_dir)
