"""Tests for Merkle manifests against in-memory Python reference trees."""

import hashlib
import shutil
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    sorted_rows,
    generate_text,
    read_arrow_table,
    with_extra_columns,
)
from tests.support import measure_shuffle_bytes, compute, table
from tickfolio.llm import jobs
from tickfolio.llm.merkle import (
    LEAF_COLUMNS,
    MerkleManifest,
    fold_proof,
    compute_leaf_digests,
    read_manifest,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# With arity 3 and superblocks of 9 leaves, these row counts fall just below, on and just above each boundary type.
ROWS_PER_SOURCE = {
    None: 2,
    "": 1,
    "a": 3,
    "B": 4,
    "é": 8,
    "ｚ": 9,
    "😀": 10,
    "hot": 82,
    "c": 27,
    "d": 28,
}
ROWS = [
    (n * 7 - 20 + 1000 * s, key, "en", n, generate_text(n, 3))
    for s, key in enumerate(ROWS_PER_SOURCE)
    for n in range(ROWS_PER_SOURCE[key])
]
EDGE_CASE_ROWS = [
    (None, "odd", None, None, None),
    (None, "odd", "", -1, ""),
    (2**63 - 1, "odd", "-", 0, "1:-Ø" * 100_000),
]
EDGE_CASE_ROWS += [(5, "odd", "en", 4, "same")] * 11 + [(5, "odd", "en", 5, "other")]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_tree(nodes, arity):
    """Return the Merkle root and the inclusion proof for each input node."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, position = divmod(leaf_index // span, arity)
            proof.append(
                (
                    "".join(groups[group_index][:position]),
                    "".join(groups[group_index][position + 1 :]),
                )
            )
        nodes, span = [digest(*group) for group in groups], span * arity
    return nodes[0], proofs


def reference_manifest(rows, arity):
    """Return the expected (doc_id, leaf, subroot, root, proof) for each row."""
    by_source = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row[1] is not None,
            row[1],
            row[0] is not None,
            row[0],
            leaf_of(row),
        ),
    ):
        by_source[row[1]].append(row)
    trees = [
        reference_tree([*map(leaf_of, source_rows)], arity)
        for source_rows in by_source.values()
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], arity)
    return [
        (row[0], leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            by_source.values(), trees, subroot_proofs
        )
        for row, leaf_proof in zip(source_rows, proofs)
    ]


def compute_root_from_proof(node, proof):
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def make_leaf_digests(spark, rows):
    return compute_leaf_digests(
        with_extra_columns(table(spark, SCHEMA, rows), "leaf", "tree", "place", "a.b")
    )


def collect_proofs(proofs_df):
    return sorted_rows(
        (*row[:4], [*map(tuple, row.proof)]) for row in proofs_df.collect()
    )


@pytest.fixture(scope="module")
def manifest(spark):
    return MerkleManifest(
        make_leaf_digests(spark, ROWS + EDGE_CASE_ROWS), arity=3, superblock_levels=2
    )


@pytest.fixture(scope="module")
def published(manifest, tmp_path_factory):
    manifest_dir = str(tmp_path_factory.mktemp("release") / "manifest")
    manifest.write(manifest_dir)
    return manifest_dir


def test_proofs_job_matches_reference(spark, sample):
    rows = [
        tuple(row.values())
        for row in read_arrow_table(sample, "documents")
        .select(LEAF_COLUMNS)
        .to_pylist()
    ]
    assert collect_proofs(jobs.document_proofs(spark, sample.folder)) == sorted_rows(
        reference_manifest(rows, 16)
    )


def test_proofs_across_superblocks_reconstruct_root(manifest):
    expected = reference_manifest(ROWS + EDGE_CASE_ROWS, 3)
    assert (
        collect_proofs(manifest.proofs()) == sorted_rows(expected)
        and manifest.root == expected[0][3]
    )
    assert manifest.proofs().select(
        fold_proof("leaf", "proof")
    ).distinct().collect() == [(manifest.root,)]
    subroots = manifest.subroots().collect()
    assert {row.source: row.leaf_count for row in subroots} == {
        **ROWS_PER_SOURCE,
        "odd": len(EDGE_CASE_ROWS),
    }
    assert {row.subroot for row in subroots} == {row[2] for row in expected}


def test_proofs_are_independent_of_superblock_size_and_query_plan(
    spark_at_scale, manifest
):
    small_block_manifest = MerkleManifest(
        make_leaf_digests(spark_at_scale, EDGE_CASE_ROWS + ROWS[::-1]),
        arity=3,
        superblock_levels=1,
    )
    assert collect_proofs(
        small_block_manifest.audit(make_leaf_digests(spark_at_scale, ROWS))
    ) == collect_proofs(manifest.proofs())


def test_audit_detects_changed_missing_and_new_rows(spark, manifest):
    edited = (*ROWS[0][:4], "edited")
    moved = (ROWS[1][0], "elsewhere", *ROWS[1][2:])
    audited_rows = [
        edited,
        moved,
        *ROWS[3:],
        *EDGE_CASE_ROWS[1:],
        (777, "a", "en", 1, "new"),
    ]
    failures = {
        row.leaf: row
        for row in manifest.audit(make_leaf_digests(spark, audited_rows))
        .filter("NOT verified")
        .collect()
    }
    observed_by_leaf = {
        leaf_of(ROWS[0]): edited,
        leaf_of(ROWS[1]): moved,
        leaf_of(ROWS[2]): None,
        leaf_of(EDGE_CASE_ROWS[0]): EDGE_CASE_ROWS[1],
    }
    assert {leaf: row.folded_root for leaf, row in failures.items()} == {
        leaf: row and compute_root_from_proof(leaf_of(row), failures[leaf].proof)
        for leaf, row in observed_by_leaf.items()
    }
    assert {
        row.doc_id
        for row in manifest.unlisted(make_leaf_digests(spark, audited_rows)).collect()
    } == {edited[0], moved[0], 777}


def test_skewed_source_with_duplicate_rows_is_spread_across_partitions(spark):
    duplicates_df = spark.range(8000).selectExpr(
        "1L AS doc_id", "'hot' AS source", "sha2('', 256) AS leaf"
    )
    proofs_df = MerkleManifest(duplicates_df, superblock_levels=2).proofs()
    partition_sizes = Counter(proofs_df.select(spark_partition_id()).collect()).values()
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 3


def test_manifest_round_trips_and_cannot_be_overwritten(
    spark, manifest, published, tmp_path
):
    assert collect_proofs(
        read_manifest(spark, published, manifest.root).proofs()
    ) == collect_proofs(manifest.proofs())
    with pytest.raises(FileExistsError):
        manifest.write(published)
    with pytest.raises(FileNotFoundError):
        read_manifest(spark, str(tmp_path))


def test_tampered_manifest_does_not_verify_tampered_row(
    spark, manifest, published, tmp_path
):
    with pytest.raises(ValueError, match="has the root"):
        read_manifest(spark, published, digest("another data set"))
    # Simulate tampering by editing both a row and its stored leaf digest.
    edited = (*ROWS[-1][:4], "forged")
    tampered_dir = str(tmp_path / "forged")
    shutil.copytree(published, tampered_dir, ignore=shutil.ignore_patterns("leaves"))
    tampered_leaves_df = spark.read.parquet(f"{published}/leaves").replace(
        leaf_of(ROWS[-1]), leaf_of(edited)
    )
    tampered_leaves_df.write.parquet(f"{tampered_dir}/leaves")
    audit_df = read_manifest(spark, tampered_dir, manifest.root).audit(
        make_leaf_digests(spark, [*ROWS[:-1], edited, *EDGE_CASE_ROWS])
    )
    assert audit_df.filter("NOT verified").select("doc_id").collect() == [(edited[0],)]


def test_changes_since_returns_diff_between_releases(spark, published):
    edited = (*ROWS[60][:4], "edited")
    moved = (ROWS[0][0], "A new source", *ROWS[0][2:])
    release_rows = [
        moved,
        ROWS[1],
        *ROWS[3:60],
        edited,
        *ROWS[61:],
        *EDGE_CASE_ROWS[1:],
        EDGE_CASE_ROWS[4],
        EDGE_CASE_ROWS[4],
    ]
    count_deltas = Counter(release_rows)
    count_deltas.subtract(ROWS + EDGE_CASE_ROWS)
    changes_df = MerkleManifest(
        make_leaf_digests(spark, release_rows), 3, 2
    ).changes_since(read_manifest(spark, published))
    expected = [
        (row[1], row[0], leaf_of(row), delta)
        for row, delta in count_deltas.items()
        if delta
    ]
    assert sorted_rows(map(tuple, changes_df.collect())) == sorted_rows(expected)


def test_single_edit_shuffles_only_affected_superblock(spark):
    leaves_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "sha2(string(id), 256) AS leaf"
    )
    old, new = (
        MerkleManifest(df, superblock_levels=2)
        for df in (leaves_df, leaves_df.replace(digest("7"), digest("x")))
    )
    assert (
        measure_shuffle_bytes(spark, lambda: compute(new.changes_since(old))) < 100_000
    )


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark, tmp_path):
    leaf = leaf_of(EDGE_CASE_ROWS[0])
    single_leaf_df = make_leaf_digests(spark, EDGE_CASE_ROWS[:1])
    single_leaf_manifest = MerkleManifest(single_leaf_df)
    assert single_leaf_manifest.audit(single_leaf_df).collect() == [
        (None, leaf, leaf, leaf, [], leaf, True)
    ]
    empty_manifest = MerkleManifest(make_leaf_digests(spark, []))
    assert (
        empty_manifest.root is None
        and empty_manifest.audit(single_leaf_df).isEmpty()
        and empty_manifest.subroots().isEmpty()
    )
    empty_manifest.write(f"{tmp_path}/manifest")
    assert single_leaf_manifest.changes_since(
        read_manifest(spark, f"{tmp_path}/manifest")
    ).collect() == [("odd", None, leaf, 1)]
