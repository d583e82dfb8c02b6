"""Tests for portfolio hierarchies, rollups, nested snapshots and portfolio overlap."""

import itertools
import json
import random

import pytest
from tests.brute_force import build_house_documents, build_snapshot, flatten_snapshot
from tests.support import assert_same_table, table
from tickfolio.jobs import portfolios, series_sql
from tickfolio.operators import overlap
from tickfolio.operators.hierarchy import hierarchy_audit, truncated_paths, node_paths
from tickfolio.operators.rollup import roll_up
from tickfolio.operators.snapshot import nest_snapshots, snapshot_parts
from tickfolio.sources.snapshot_json import write_snapshot_parts

POSITION_SCHEMA = "node_id long, value double, volatility double, drawdown double"
ENTRY_SCHEMA = "root_id long, path string, place int, label string, value double, volatility double, drawdown double"

# Each case is (root positions, one position per child, expected root total, expected root volatility).
# Positions are (value, volatility) pairs.
CASES = {
    "long only": ([(1000, 0.1)], [(500, 0.4)], 1500, 0.2),
    "short in the same node": ([(1000, 0.1), (-500, 0.4)], [], 500, -0.2),
    "the same short in a child": ([(1000, 0.1)], [(-500, 0.4)], 500, 0.2),
    "children net short": ([(1000, 0.1)], [(200, 0.3), (-700, 0.4)], 500, 0.2),
    "children net to exactly zero": (
        [(1000, 0.1)],
        [(0.1, 9.0), (0.2, 9.0), (-0.3, 9.0)],
        1000,
        0.1,
    ),
    "root net short": ([(-1000, 0.1)], [(500, 0.4)], -500, 0.0),
    "unpriced symbol": ([(1000, 0.1)], [(None, None)], None, 0.0),
    "short history": ([(1000, 0.1)], [(500, None)], 1500, None),
    "short history behind a closed gate": ([(1000, 0.1)], [(-500, None)], 500, 0.2),
    "empty": ([], [], 0.0, 0.0),
}


def test_rollup_handles_non_positive_totals_and_nulls(spark):
    nodes, positions = [], []
    for case, (root_positions, child_positions, *_) in CASES.items():
        nodes += [
            (case, 0, [0]),
            *(
                (case, child, [child, 0])
                for child in range(1, len(child_positions) + 1)
            ),
        ]
        positions += [(case, 0, *position, None) for position in root_positions]
        positions += [
            (case, child, *position, None)
            for child, position in enumerate(child_positions, 1)
        ]
    nodes = table(spark, "case string, node_id long, path array<long>", nodes)
    actual = roll_up(
        nodes, table(spark, f"case string, {POSITION_SCHEMA}", positions), by=["case"]
    )
    expected = [
        (case, total, volatility, 0.0)
        for case, (*_, total, volatility) in CASES.items()
    ]
    assert_same_table(actual.filter("node_id = 0").drop("node_id", "path"), expected)


def test_two_level_rollup_matches_known_values(spark):
    # Value, volatility and drawdown of three positions, followed by the expected metrics for their two portfolios.
    positions = [
        (1, 9207.0, 0.003473908980819624, -0.7361397311353155),
        (1, 16076.5, 0.0006967222823336286, -0.24521606893929793),
        (2, 10783.8, 0.0005881825342891691, -0.13052355904742885),
    ]
    expected = [(1, 36067.3, 0.001373210042659428, -0.7361397311353155), positions[2]]
    nodes = table(spark, "node_id long, path array<long>", [(1, [1]), (2, [2, 1])])
    actual = sorted(
        roll_up(nodes, table(spark, POSITION_SCHEMA, positions)).drop("path").collect()
    )
    assert actual == [pytest.approx(row, rel=1e-12) for row in expected]


def test_hierarchy_audit_classifies_long_chains_and_cycles(either_spark):
    def make_chain(first_id, length, parent_id):
        return [
            (first_id + n, first_id + n - 1 if n else parent_id) for n in range(length)
        ]

    nodes = (
        make_chain(0, 70, None)
        + make_chain(100, 17, -1)
        + make_chain(200, 96, 295)
        + make_chain(1000, 700, 250)
    )
    positions = table(either_spark, "node_id long", [(-1,)])
    audit = hierarchy_audit(
        table(either_spark, "node_id long, parent_id long", nodes), positions
    )
    nodes_by_status = {
        "orphaned": range(100, 117),
        "in_cycle": range(200, 296),
        "under_cycle": range(1000, 1700),
    }
    expected = [
        (node, status, None, None, 0)
        for status, node_ids in nodes_by_status.items()
        for node in node_ids
    ]
    assert_same_table(
        audit,
        [
            (-1, "unknown", None, None, 1),
            *((n, "rooted", 0, n, 0) for n in range(70)),
            *expected,
        ],
    )


def test_hierarchy_audit_handles_table_without_root(spark):
    nodes = table(spark, "node_id long, parent_id long", [(1, 99), (2, 1), (3, 3)])
    audit = hierarchy_audit(nodes, nodes.limit(0)).select("node_id", "status")
    assert_same_table(audit, [(1, "orphaned"), (2, "orphaned"), (3, "in_cycle")])


def test_house_snapshots_match_recursive_valuation(either_spark, awkward):
    trees = build_house_documents(
        awkward.rows(
            "SELECT node_id, parent_id, name FROM portfolio_nodes ORDER BY node_id"
        ),
        awkward.rows(
            "SELECT node_id, symbol, quantity FROM positions ORDER BY position_id"
        ),
    )
    market = {row[0]: row[3:] for row in awkward.rows(series_sql.SYMBOL_RISK)}
    expected = [
        (root, *row)
        for root, tree in trees.items()
        for row in flatten_snapshot(build_snapshot(tree, market))
    ]

    actual = []
    for tree in portfolios.nest_snapshot(either_spark, awkward.folder).collect():
        rows = flatten_snapshot(json.loads(tree.snapshot))
        node_count = sum(row[1] < 0 for row in rows)
        assert tree[1:4] == (node_count, len(rows) - node_count, rows[0][3])
        actual += [(tree.root_id, *row) for row in rows]
    assert_same_table(table(either_spark, ENTRY_SCHEMA, actual), expected)


def test_rolls_up_and_nests_300_level_tree(spark):
    nodes = table(
        spark,
        "node_id long, parent_id long, name string",
        [(n, n - 1 or None, "") for n in range(1, 301)],
    )
    position_rows = [
        (node, "A", node, 1.0, 0.5, -node / 1000) for node in range(1, 301)
    ]
    positions = table(
        spark, f"position_id long, symbol string, {POSITION_SCHEMA}", position_rows
    )
    (tree,) = nest_snapshots(node_paths(nodes), positions).collect()
    node_metrics = [
        row[3:] for row in flatten_snapshot(json.loads(tree.snapshot)) if row[1] < 0
    ]
    assert node_metrics == [(total, 0.5, -0.3) for total in range(300, 0, -1)]


def test_rolls_up_100k_node_chain_with_non_positive_subtotals(spark):
    # Every node has value 1 except node 60,000, whose short position keeps totals negative for 1,500 levels above it.
    num_nodes, short_node_id = 100_000, 60_000
    nodes = spark.range(num_nodes).selectExpr(
        "id AS node_id", "nullif(id - 1, -1) AS parent_id"
    )
    value_expr = f"if(node_id = {short_node_id}, -41500d, 1d) AS value"
    risk_exprs = "node_id % 8 / 8 AS volatility", "-(node_id % 70001) / 1e6 AS drawdown"
    positions = nodes.selectExpr("node_id", value_expr, *risk_exprs)

    expected = []
    total = 0.0
    weighted_vol = 0.0
    worst_drawdown = 0.0
    for node in reversed(range(num_nodes)):
        value = -41500.0 if node == short_node_id else 1.0
        weighted_vol = (
            (node % 8 / 8 if value > 0 else 0) + (weighted_vol if total > 0 else 0)
            if total + value > 0
            else 0
        )
        total = total + value
        worst_drawdown = min(worst_drawdown, -(node % 70001) / 1e6)
        expected.append(
            (node, total, weighted_vol / total if total > 0 else 0, worst_drawdown)
        )
    assert_same_table(
        roll_up(truncated_paths(nodes), positions).drop("parent_id", "path"), expected
    )


def test_large_snapshot_is_split_into_bounded_parts(spark_at_scale, tmp_path):
    nodes = table(
        spark_at_scale,
        "node_id long, path array<long>, name string",
        [(1, [1], "top"), (2, [2, 1], "end")],
    )
    position_rows = [
        (position_id, str(position_id), 1, 1.0, 0.0, 0.0) for position_id in range(298)
    ]
    positions = table(
        spark_at_scale,
        f"position_id long, symbol string, {POSITION_SCHEMA}",
        position_rows,
    )
    parts_df = snapshot_parts(nodes, positions, pieces_per_part=100)
    parts = parts_df.orderBy("part_no").collect()
    assert [part.node_count + part.position_count for part in parts] == [100, 100, 100]
    labels = [
        row[2]
        for row in flatten_snapshot(json.loads("".join(part.text for part in parts)))
    ]
    assert labels == ["top", *map(str, range(298)), "end"]

    write_snapshot_parts(parts_df, str(tmp_path))
    document = json.loads(
        "".join(file.read_text() for file in sorted(tmp_path.glob("part-*")))
    )
    assert (document["root_id"], document["total_value"]) == (1, 298)
    assert [row[2] for row in flatten_snapshot(document["snapshot"])] == labels


@pytest.mark.parametrize(
    ("session", "family"), [("spark", 10), ("spark_at_scale", 300)]
)
def test_similar_portfolios_has_exact_scores_and_high_recall(
    request, sample, session, family
):
    rng = random.Random(5)
    holdings = sample.rows("SELECT node_id, symbol FROM positions")
    holdings += [(node, symbol) for node in range(100) for symbol in [*"abcdea", None]]
    holdings += [
        (node, symbol)
        for node in range(1000, 1000 + family)
        for symbol in [*"abcde", str(node)]
    ]
    holdings += [(node, symbol) for node in range(110, 113) for symbol in "abcd"]
    holdings += [
        (node, f"s{n}")
        for node in range(200, 220 + family)
        for n in rng.sample(range(30), 26)
    ]
    symbol_sets = {}
    for node, symbol in holdings:
        symbol_sets.setdefault(node, set()).update({symbol} - {None})
    pairs = itertools.combinations(
        sorted(node for node in symbol_sets if len(symbol_sets[node]) >= 5), 2
    )
    counts = (
        (
            a,
            b,
            len(symbol_sets[a] & symbol_sets[b]),
            len(symbol_sets[a] | symbol_sets[b]),
        )
        for a, b in pairs
    )
    expected = {
        (a, b, shared, union, shared / union)
        for a, b, shared, union in counts
        if 5 * shared >= 4 * union
    }

    positions = table(
        request.getfixturevalue(session), "node_id long, symbol string", holdings
    )
    actual = overlap.similar_portfolios(positions).collect()
    assert len(actual) == len(set(actual))
    assert set(actual) <= expected
    false_negatives = expected - set(actual)
    non_identical_pairs = {pair for pair in expected if pair[4] < 1}
    assert false_negatives <= non_identical_pairs
    assert len(false_negatives) <= 0.05 * len(non_identical_pairs)


def test_large_group_below_similarity_threshold_generates_no_candidates(
    spark, monkeypatch
):
    original_shared_counts = overlap._shared_counts
    candidate_counts = []

    def spy_shared_counts(candidates, holdings):
        candidate_counts.append(candidates.count())
        return original_shared_counts(candidates, holdings)

    monkeypatch.setattr(overlap, "_shared_counts", spy_shared_counts)
    symbol_expr = "explode(array('a', 'b', 'c', 'd', 'e', string(id))) AS symbol"
    assert overlap.similar_portfolios(
        spark.range(5_000).selectExpr("id AS node_id", symbol_expr)
    ).isEmpty()
    assert candidate_counts == [0]
