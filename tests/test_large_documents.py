"""Tests for documents and snapshots that are too large or deeply nested to fit in one row."""

import json
import random
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from tests.brute_force import (
    collect_nodes,
    parse_document,
    collect_positions,
    build_snapshot,
    flatten_snapshot,
)
from tests.support import (
    assert_same_table,
    compute,
    count_spark_jobs,
    count_plan_operators,
    table,
)
from tickfolio import batch
from tickfolio.jobs import files
from tickfolio.operators.snapshot import (
    FRAGMENTS_PER_PART,
    SnapshotTooLarge,
    concat_parts,
)
from tickfolio.plans.batches import BATCH_BYTES, bounded_batches
from tickfolio.plans.scratch import materialize
from tickfolio.sources.json_text import indented_lines
from tickfolio.sources.portfolio_json import (
    POSITIONS_PER_ROW,
    PortfolioDocuments,
    document_rows,
)
from tickfolio.sources.snapshot_json import (
    snapshot_entries,
    write_bare_snapshots,
    write_snapshots,
)

MARKET = {
    "A": (2.0, 0.5, -0.1),
    'B,"snapshot":}}': (0.125, 0.25, -0.3),
    "NEW": (7.0, None, 0.0),
}


def generate_portfolio_tree(rng, depth, max_positions=3):
    symbols = rng.choices(
        [*MARKET, "UNKNOWN"], [60, 60, 1, 1], k=rng.randint(0, max_positions)
    )
    positions = [
        {"symbol": symbol, "quantity": rng.choice([1, 2, 0.5, -3, 0])}
        for symbol in symbols
    ]
    children = [
        generate_portfolio_tree(rng, depth - 1, max_positions)
        for _ in range(rng.randint(0, 3) if depth else 0)
    ]
    return {
        "sub_portfolios": children,
        "positions": positions,
        "name": rng.choice(["", None, 'Ø\t"\\\n', "{[,:]}"]),
    }


@pytest.fixture(scope="module")
def trees():
    rng = random.Random(7)
    wide_node = {
        "positions": [{"symbol": "A", "quantity": n % 5 - 1} for n in range(22_500)]
    }
    generated = {f"{n}.json": generate_portfolio_tree(rng, 4) for n in range(30)}
    return generated | {
        "wide.json": {
            "sub_portfolios": [
                generated["1.json"],
                wide_node | {"sub_portfolios": [{}]},
                {},
            ]
        }
    }


def build_document_parts(spark, trees):
    uploads = table(
        spark,
        "file string, body string",
        [(name, json.dumps(tree)) for name, tree in trees.items()],
    )
    risk_schema = "symbol string, last_price double, volatility double, drawdown double"
    risk = table(
        spark, risk_schema, [(symbol, *metrics) for symbol, metrics in MARKET.items()]
    )
    return batch.document_parts(PortfolioDocuments(uploads, node_paths=False), risk)


def test_incremental_parser_matches_full_decode_with_duplicate_keys():
    rng = random.Random(5)

    def generate_node(depth):
        child_members = [
            f'"sub_portfolios": [{", ".join(generate_node(depth - 1) for _ in range(n))}]'
            for n in (1, 2)
            if depth
        ]
        members = [
            *child_members * 4,
            '"name": "a"',
            '"name": null',
            '"sub_portfolios": []',
            '"owner": {"name": 1}',
        ]
        members += [
            f'"positions": [{{"symbol": "A", "quantity": {n}}}]' for n in range(3)
        ]
        members += rng.sample(
            [
                '"name": 1',
                '"positions": [1]',
                '"positions": {}',
                '"sub_portfolios": [[]]',
            ],
            1,
        )
        return "{" + " ,".join(rng.choices(members, k=rng.randrange(5))) + "}"

    bodies = [generate_node(2) for _ in range(3000)]
    bodies += [
        body[:i] + rng.choice(["", ",", "]", "}"]) + body[i + 1 :]
        for body in bodies
        for i in [-2, 20]
    ]
    for body in bodies:
        tree, rows = parse_document(body), [
            row for _, row in document_rows(body, node_paths=True) if not row[0]
        ]
        assert [(row[3], row[6]) for row in rows] == [
            (path, node.get("name", "Portfolio")) for path, node in collect_nodes(tree)
        ]
        assert [
            (row[3], n, *position)
            for row in rows
            for n, position in enumerate(zip(*row[-2:]))
        ] == collect_positions(tree)
    assert (
        0.2
        < sum(parse_document(body) is not None for body in bodies) / len(bodies)
        < 0.8
    )


def test_validation_error_includes_node_path():
    body = '{"sub_portfolios": [{}, {"sub_portfolios": [{}, {}, {"positions": [{"symbol": "A"}]}]}]}'
    ((_, row),) = document_rows(body, node_paths=False)
    assert row[0] == "a quantity is missing or not a number in node /1/2/"


def test_row_and_batch_sizes_are_bounded(trees):
    rows = document_rows(json.dumps(trees["wide.json"]), node_paths=True)
    assert max(len(row[-1]) for _, row in rows) == POSITIONS_PER_ROW
    batches = list(
        bounded_batches(
            [(10_000, ("x" * 10_000,))] * 2000, pa.schema({"text": pa.string()})
        )
    )
    assert (
        sum(map(len, batches)) == 2000
        and max(record_batch.nbytes for record_batch in batches) <= BATCH_BYTES
    )


def test_node_paths_of_one_document_can_exceed_two_gigabytes(spark):
    depth = 47_000
    nested_df = table(
        spark, "body string", [('{"sub_portfolios": [' * depth + "{}" + "]}" * depth,)]
    )
    path_stats = (
        PortfolioDocuments(nested_df)
        .nodes()
        .select(F.sum(octet_length("node_path")), F.max("depth"))
    )
    assert path_stats.first() == ((depth + 1) ** 2, depth) and (depth + 1) ** 2 > 2**31


def test_multipart_snapshots_round_trip_without_splitting_across_files(
    either_spark, trees, tmp_path
):
    expected = [
        (name, *row)
        for name, tree in trees.items()
        for row in flatten_snapshot(build_snapshot(tree, MARKET))
    ]
    stored = write_snapshots(
        build_document_parts(either_spark, trees), str(tmp_path), ["file"]
    )
    actual = stored.entries("file").toArrow()
    decoded = {}
    assert_same_table(actual, expected)
    for text in (file.read_text() for file in tmp_path.glob("part-*")):
        while text := text.lstrip():
            document, end = json.JSONDecoder().raw_decode(text)
            decoded[document["file"]], text = document["snapshot"], text[end:]
    assert_same_table(
        actual,
        [
            (name, *row)
            for name, snapshot in decoded.items()
            for row in flatten_snapshot(snapshot)
        ],
    )

    parts = stored.parts().filter("file = 'wide.json'").orderBy("part_no").collect()
    assert [part.part_no for part in parts] == [1, 2, 3]
    assert json.loads("".join(part.text for part in parts)) == decoded["wide.json"]
    assert all(
        part.text.count("{") <= FRAGMENTS_PER_PART + POSITIONS_PER_ROW for part in parts
    )


def test_bare_snapshots_use_one_file_each_and_support_indentation(
    spark, trees, tmp_path
):
    parts = materialize(
        build_document_parts(
            spark, {name: trees[name] for name in ("2.json", "wide.json")}
        )
    )
    for indent in (None, 2):
        write_bare_snapshots(parts, f"{tmp_path}/{indent}", indent=indent)
    for name in ("2.json", "wide.json"):
        (compact,), (indented,) = (
            tmp_path.glob(f"{indent}/file={name}/part-*") for indent in (None, 2)
        )
        assert json.loads(indented.read_text()) == json.loads(compact.read_text())
        assert indented.read_text().startswith('{\n  "name": ')


def test_indented_lines_matches_json_dumps_across_chunk_boundaries(trees):
    for tree in [*list(trees.values())[:10], {"a": [[], {}, [1e-7, True]]}]:
        chunks = json.JSONEncoder(separators=(",", ":")).iterencode(tree)
        assert "\n".join(indented_lines(chunks, 3)) == json.dumps(tree, indent=3)


def test_tree_larger_than_heap_is_written_as_valid_json(tmp_path):
    script = """if True:
        import sys
        from tickfolio.operators.snapshot import snapshot_parts
        from tickfolio.session import build_session
        from tickfolio.sources.snapshot_json import write_bare_snapshots

        spark = build_session("local[2]", {"spark.driver.memory": "512m", "spark.sql.shuffle.partitions": "32"})
        spark.conf.set("spark.tickfolio.groupRows", "2000")
        nodes = spark.range(1).selectExpr("id AS node_id", "array(id) AS path", "'all' AS name")
        fields = "lpad(id, 4000) AS symbol", "1d AS value", "0d AS volatility", "0d AS drawdown"
        held = spark.range(150_000).selectExpr("id AS position_id", "0L AS node_id", *fields)
        write_bare_snapshots(snapshot_parts(nodes, held, pieces_per_part=50), sys.argv[1], "root_id")
    """
    subprocess.run(
        [sys.executable, "-c", script, tmp_path],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )
    (file,) = tmp_path.glob("root_id=0/part-*")
    assert file.stat().st_size > 512 << 20
    with file.open() as lines:
        order_checks = Counter(
            index < 0 or int(fields[0]) == index
            for _, index, fields in snapshot_entries(lines)
        )
    assert order_checks == {True: 150_001}


def test_oversized_snapshot_is_rejected_before_concatenation(spark, trees):
    parts = materialize(build_document_parts(spark, trees))
    with pytest.raises(SnapshotTooLarge, match=r"wide\.json.*Use snapshot_parts"):
        concat_parts(parts, ["file"], max_bytes=1_000_000)
    assert concat_parts(parts, ["file"], max_bytes=2_000_000).count() == len(trees)


def test_large_files_are_distributed_across_partitions(spark, tmp_path):
    for index in range(700):
        (tmp_path / f"{index}.json").write_text(
            json.dumps({"owner": "x" * 150_000} if index < 64 else {})
        )
    large_files = (
        PortfolioDocuments.from_folder(spark, str(tmp_path))
        .accepted()
        .filter("file_id < 64")
    )
    file_counts = Counter(
        partition_id
        for (partition_id,) in large_files.select(spark_partition_id()).collect()
    )
    assert (
        file_counts.total() == 64
        and max(file_counts.values()) <= 12 + 64 / spark.sparkContext.defaultParallelism
    )


def test_rollup_and_nesting_share_one_shuffle(spark, trees, larger_sample):
    assert count_plan_operators(build_document_parts(spark, trees))["Exchange"] == 1
    assert (
        count_spark_jobs(
            spark,
            lambda: compute(files.portfolio_snapshot(spark, larger_sample.folder)),
        )
        <= 13
    )
