"""Find portfolios with near-identical symbol sets, and therefore the same risk exposure.

Portfolios with identical symbol sets are first deduplicated into one *basket*, so a model portfolio with a
million copies is compared once. MinHash LSH (Broder, 1997) selects candidate pairs of baskets that match on a
full band, and each candidate's overlap is then computed exactly. Symbol sets are never collected into one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    struct,
    xxhash64,
)

from tickfolio.plans import sizes
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize
from tickfolio.plans.series import Series

# Enough hashes per band that sharing a few popular symbols almost never produces a candidate pair.
HASHES_PER_BAND = 8
# If any bucket has more baskets than this, buckets are split by prefix filtering before pairs are generated.
SMALL_BUCKET_SIZE = 32
# Groups larger than this are joined in shards of about this size to limit skew.
SHARD_ROWS = 1_000


def similar_portfolios(
    positions: DataFrame,
    min_percent: int = 80,
    min_symbols: int = 5,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Return node pairs whose symbol sets have a Jaccard similarity of at least `min_percent` percent.

    Reported similarities are exact, and identical sets are always found. A pair exactly at the threshold is
    missed with probability `miss_rate`; the false negative rate is much lower for more similar pairs.
    """
    if not 50 <= min_percent < 100:
        raise ValueError(
            f"min_percent must be at least 50 and below 100, not {min_percent}"
        )
    holdings = materialize(
        positions.filter("symbol IS NOT NULL").select("node_id", "symbol").distinct()
    )
    # Fingerprint each symbol set with two independent 64-bit hashes.
    fingerprint_sql = "struct(count(*) AS size, bit_xor(xxhash64(0, symbol)) AS a, bit_xor(xxhash64(1, symbol)) AS b)"
    fingerprints = holdings.groupBy("node_id").agg(
        expr(fingerprint_sql).alias("basket")
    )
    members = materialize(fingerprints.filter(f"basket.size >= {min_symbols}"))
    baskets = Lookup(
        members.groupBy("basket").agg(
            F.min("node_id").alias("leader"), _shard_count(positions)
        ),
        "basket",
    )
    leaders = baskets.table.selectExpr("leader", "basket.size", "shards")

    num_bands = math.ceil(
        math.log(miss_rate) / math.log(1 - (min_percent / 100) ** HASHES_PER_BAND)
    )
    pairs = (
        _shared_counts(
            _find_candidate_pairs(
                _assign_lsh_buckets(holdings, leaders, num_bands), holdings, min_percent
            ),
            holdings,
        )
        .unionByName(
            leaders.selectExpr(
                "struct(*) AS a", "struct(*) AS b", "size AS shared_count"
            )
        )
        .selectExpr("*", "a.size + b.size - shared_count AS union_count")
        .filter(f"100 * shared_count >= {min_percent} * union_count")
    )
    sharded_members = baskets.join(members).selectExpr(
        "leader", "pmod(xxhash64(node_id), shards) AS shard", "node_id"
    )
    for side in "ab":
        replicated_pairs = pairs.selectExpr(
            "*", f"{side}.leader", f"explode(sequence(0, {side}.shards - 1)) AS shard"
        )
        side_members = sharded_members.withColumnRenamed("node_id", f"{side}_id").hint(
            "merge"
        )
        pairs = (
            sizes.repartition_for_fanout(replicated_pairs, "leader", "shard")
            .join(side_members, ["leader", "shard"])
            .drop("leader", "shard")
        )
    return pairs.filter("a.leader != b.leader OR a_id < b_id").selectExpr(
        "least(a_id, b_id) AS node_a",
        "greatest(a_id, b_id) AS node_b",
        "shared_count",
        "union_count",
        "shared_count / union_count AS similarity",
    )


def _shard_count(rows: DataFrame) -> Column:
    """Return an aggregate expression for the number of shards to split a group into."""
    return ceil(
        count("*")
        / sizes.get_int_setting(rows.sparkSession, sizes.GROUP_ROWS_SETTING, SHARD_ROWS)
    ).alias("shards")


def _assign_lsh_buckets(
    holdings: DataFrame, leaders: DataFrame, num_bands: int
) -> DataFrame:
    """Return one row per basket (`entry`) and band, with the band's MinHash values hashed into `bucket`."""
    minhashes = (
        expr(f"min(xxhash64(token, band, {hash_index}))")
        for hash_index in range(HASHES_PER_BAND)
    )
    tokens = holdings.selectExpr("node_id AS leader", "xxhash64(symbol) AS token")
    return materialize(
        sizes.range_partition_by_group(
            Lookup(leaders, "leader").join(tokens, "inner"), "leader", "token"
        )
        .selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
        .groupBy(*leaders.columns, "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .select("bucket", struct(*leaders.columns).alias("entry"))
    )


def _find_candidate_pairs(
    buckets: DataFrame, holdings: DataFrame, min_percent: int
) -> DataFrame:
    """Return distinct pairs of similarly sized baskets that share a bucket, with `a` no larger than `b`."""
    shared_buckets = Lookup(
        buckets.groupBy("bucket").count().filter("count > 1"),
        "bucket",
        largest=F.max("count"),
    )
    entries = shared_buckets.join(buckets, "left_semi")
    if (shared_buckets.figures["largest"] or 0) > SMALL_BUCKET_SIZE:
        entries = materialize(_apply_prefix_filter(entries, holdings, min_percent))
        shard_counts = (
            entries.filter("as_smaller").groupBy("bucket").agg(_shard_count(entries))
        )
        entries = Lookup(shard_counts, "bucket").join(entries, "inner")
    else:
        entries = entries.selectExpr("*", "true AS as_smaller", "1L AS shards")
    left = entries.filter("as_smaller").selectExpr(
        "bucket", "pmod(xxhash64(entry), shards) AS shard", "entry AS a"
    )
    right = entries.selectExpr(
        "bucket", "explode(sequence(0, shards - 1)) AS shard", "entry AS b"
    )
    return (
        sizes.repartition_for_fanout(left, "bucket", "shard")
        .join(right.hint("merge"), ["bucket", "shard"])
        .filter(
            f"(a.size, a.leader) < (b.size, b.leader) AND 100 * a.size >= {min_percent} * b.size"
        )
        .select("a", "b")
        .distinct()
    )


def _apply_prefix_filter(
    entries: DataFrame, holdings: DataFrame, min_percent: int
) -> DataFrame:
    """Split buckets by each basket's rarest symbols without losing qualifying pairs (Xiao et al., 2008).

    Similar baskets differ by a bounded number of symbols, so their prefixes must overlap when sorted by frequency.
    This breaks up large groups of baskets that share a common core but differ too much to meet the threshold.
    """
    candidate_nodes = entries.selectExpr(
        "entry.leader AS node_id", "entry.size"
    ).distinct()
    candidate_holdings = materialize(
        Lookup(candidate_nodes, "node_id").join(holdings, "inner")
    )
    with_frequency = Lookup(
        candidate_holdings.groupBy("symbol").count(), "symbol"
    ).join(candidate_holdings)
    ranking = Series(with_frequency, order=("count", "symbol"), keys=("node_id",))
    max_diff_percent = 100 - min_percent
    prefixes = ranking.own_rows(ranking.numbered_rows()).filter(
        f"100 * (row_no - 1) <= {max_diff_percent} * size"
    )
    baskets = entries.groupBy(expr("entry.leader AS node_id"), "entry").agg(
        collect_list("bucket").alias("buckets")
    )
    return (
        Lookup(baskets, "node_id")
        .join(prefixes, "inner")
        .withColumn("bucket", explode("buckets"))
        .selectExpr(
            "xxhash64(bucket, symbol) AS bucket",
            "entry",
            f"{100 + min_percent} * (row_no - 1) <= {max_diff_percent} * size AS as_smaller",
        )
    )


def _shared_counts(candidates: DataFrame, holdings: DataFrame) -> DataFrame:
    """Add `shared_count`, the intersection size, by semi-joining the symbols of `a` to those of `b`.

    Each basket's symbols are hashed into parts of bounded size to spread large baskets across tasks.
    """
    rows_per_part = sizes.get_int_setting(
        holdings.sparkSession, sizes.GROUP_ROWS_SETTING, SHARD_ROWS
    )
    candidates = materialize(candidates).selectExpr(
        "*", "a.leader AS node_id", f"ceil(a.size / {rows_per_part}) AS parts"
    )
    candidate_holdings = Lookup(
        candidates.select("node_id", "parts").distinct(), "node_id"
    ).join(holdings, "inner")
    salted_symbols = candidate_holdings.selectExpr(
        "node_id", "pmod(xxhash64(symbol), parts) AS part", "symbol"
    )
    replicated_pairs = candidates.selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS part"
    )
    probes = sizes.repartition_for_fanout(replicated_pairs, "node_id", "part").join(
        salted_symbols.hint("merge"), ["node_id", "part"]
    )
    return (
        probes.withColumn("node_id", col("b.leader"))
        .join(holdings, ["node_id", "symbol"], "left_semi")
        .groupBy("a", "b")
        .agg(count("*").alias("shared_count"))
    )
