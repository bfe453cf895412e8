"""Tests for salted against unsalted joins on synthetic data where a third of rows share a key."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from tickbars.llm.hot_keys import HotKeys
from tickbars.session import configured

pytestmark = pytest.mark.usefixtures("early_salting")

NO_AQE_OR_AUTO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def rows(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 2_400, numPartitions=8).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(2_000).selectExpr("id div 2 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    salted_df = HotKeys.of(rows, "key").join(rows, lookup, how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        rows.join(lookup, "key", how)
    )


def test_hot_and_null_keys_are_spread_across_partitions(spark, rows, lookup):
    with configured(spark, NO_AQE_OR_AUTO_BROADCAST_CONF):
        joined_df = HotKeys.of(rows, "key").join(rows, lookup, "left")
        key_partitions_df = joined_df.select("key", F.spark_partition_id()).distinct()
        salted_keys_df = (
            key_partitions_df.groupBy("key").count().filter("count > 3").select("key")
        )
        assert collect_sorted_rows(salted_keys_df) == [(None,), (0,)]


def test_join_on_empty_input_returns_no_rows(rows, lookup):
    assert (
        collect_sorted_rows(
            HotKeys.of(rows.limit(0), "key").join(rows.limit(0), lookup)
        )
        == []
    )
