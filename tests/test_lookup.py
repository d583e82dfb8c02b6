"""Tests for salted joins on duplicate rows."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from tickfolio.plans.lookup import Lookup


def test_duplicate_rows_of_hot_key_are_distributed_across_partitions(spark_at_scale):
    price_lookup = Lookup(
        spark_at_scale.range(1).selectExpr("'HOT' AS symbol", "2 AS price"), "symbol"
    )
    duplicates_df = spark_at_scale.range(2400, numPartitions=24).selectExpr(
        "'HOT' AS symbol", "1 AS quantity"
    )
    joined = (
        price_lookup.join(duplicates_df)
        .select(spark_partition_id().alias("task"), "price")
        .collect()
    )
    assert [row.price for row in joined] == [2] * 2400
    assert max(Counter(row.task for row in joined).values()) <= 1600
