"""Tests that range-partitioned ranks and running totals match standard window functions."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from tests.support import assert_same_table, make_price_ticks
from tickfolio.operators.ticks import store_sorted
from tickfolio.plans.numbering import with_rank, with_offsets


def make_skewed_df(spark, num_rows=500):
    team_expr = "struct(CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 5 > 0 THEN string(id % 40) END AS name) AS team"
    return spark.range(num_rows).selectExpr(
        "id", team_expr, "id * 37 % 501 AS turn", "id % 4 AS _shift"
    )


def test_ranks_and_offsets_match_window_functions(either_spark):
    df = make_skewed_df(either_spark)
    team_window = Window.partitionBy("team").orderBy("turn")
    ranks = df.select(
        "id", "_shift", (row_number().over(team_window) - 1).cast("long").alias("place")
    )
    assert_same_table(
        with_rank(df, ["team"], ["turn"], "place").select(*ranks.columns), ranks
    )
    offsets = df.select(
        "id", (F.sum("_shift").over(team_window) - col("_shift")).alias("start")
    )
    assert_same_table(
        with_offsets(df, ["team"], ["turn"], col("_shift"), "start").select(
            "id", "start"
        ),
        offsets,
    )


def test_with_rank_handles_global_ordering_and_empty_input(spark_at_scale):
    ranked_df = with_rank(make_skewed_df(spark_at_scale), [], [desc("id")], "place")
    assert_same_table(
        ranked_df.select("id", "place"), [(n, 499 - n) for n in range(500)]
    )
    assert with_rank(make_skewed_df(spark_at_scale, 0), [], ["id"], "place").isEmpty()


def test_store_sorted_plan_does_not_grow_with_partition_count(spark, tmp_path):
    def get_plan_length(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        sorted_df = store_sorted(
            make_price_ticks(session, A=[1.0] * 400), f"{tmp_path}/{num_partitions}"
        )
        assert_same_table(
            sorted_df.select("row_no", "seq"), [(seq + 1, seq) for seq in range(400)]
        )
        return len(sorted_df._jdf.queryExecution().analyzed().toString())

    assert get_plan_length(64) < 1.1 * get_plan_length(2)
