import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tallymill.operators.joins import LookupTable, salted_join
from tests.support import configured, get_query_plan

ROW_COUNT = 60_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates of one hot key, and a third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 1000)
    return spark.range(0, ROW_COUNT, numPartitions=64).select(key.alias("key"))


@pytest.fixture
def names(spark):
    return spark.range(500).select(col("id").alias("key"), F.hex("id").alias("name"))


def count_rows_by_value(df):
    return set(df.groupBy(*df.columns).count().collect())


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def is_name_column_broadcast(df):
    return bool(re.search(r"BroadcastExchange\nInput .*name#", get_query_plan(df)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, names, how):
    assert count_rows_by_value(
        salted_join(facts, names, ["key"], how)
    ) == count_rows_by_value(facts.join(names, "key", how))


def test_salted_join_spreads_hot_keys_across_partitions(
    facts, names, no_broadcasts, many_partitions
):
    assert get_max_partition_size(facts.join(names, "key", "left")) > ROW_COUNT / 3
    assert get_max_partition_size(salted_join(facts, names, ["key"])) < ROW_COUNT / 5


def test_lookup_join_respects_broadcast_threshold(facts, names, spark):
    broadcast_join_df = LookupTable(names, ["key"]).join(facts)
    assert is_name_column_broadcast(broadcast_join_df)

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        shuffle_join_df = LookupTable(names, ["key"]).join(facts)
        assert not is_name_column_broadcast(shuffle_join_df)
        assert count_rows_by_value(shuffle_join_df) == count_rows_by_value(
            broadcast_join_df
        )
