"""Tests that query results are unchanged after an executor's shuffle output and cached blocks are lost."""

import pytest

from tallyframe.catalog import QUERIES
from tallyframe.models.blocks import MatrixBlocks
from tests.support import assert_same_rows


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached RDD blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.fixture
def other_partitioning(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    yield lambda: spark.conf.set(conf_key, 3)
    spark.conf.set(conf_key, original_value)


@pytest.mark.parametrize(
    "name",
    [
        "district_stunting_order",
        "survey_stratified_sample",
        "house_approximate_neighbors",
        "house_price_network",
    ],
)
def test_query_returns_same_rows_after_executor_loss(
    spark, medium_dir, monkeypatch, other_partitioning, name
):
    expected = QUERIES[name](spark, medium_dir).toArrow()
    original_reduce = MatrixBlocks.reduce

    def reduce_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_reduce(*args)

    monkeypatch.setattr(MatrixBlocks, "reduce", reduce_after_executor_loss)
    other_partitioning()
    result = QUERIES[name](spark, medium_dir)
    result.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)
