"""Portfolio trees kept as a table of `node_id` and `parent_id`, which is NULL at a root.

Parent links are followed by pointer jumping: each pass joins every node to what its farthest known
ancestor has already learned, so the number of passes grows with the logarithm of the depth. There is no
depth limit, and cycles and missing parents neither hang nor fail a job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from tickfolio.functions.columns import quoted_columns
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize
from tickfolio.plans.series import PrefixAggregate, Series

# Against a broadcast table, further jumps within one pass cost no shuffle.
_JUMPS_PER_BROADCAST = 3
#: How many ancestors `near_paths` lists for a node.
MAX_NEAR_ANCESTORS = 32
_UNBOUNDED_PATH_LENGTH = 2**31 - 1

_UNRESOLVED_CONDITION = "_climb.above IS NOT NULL AND NOT _climb.orphaned"


def _traverse_ancestors(nodes: DataFrame, path_length: int = 0) -> DataFrame:
    """Add `_climb`, which tells how far each node's chain of parents leads.

    `top` is the highest node reached, `depth` the number of links up to it and `above` its parent: NULL if
    `top` is a root, a missing node if `orphaned`, and otherwise a node in or under a cycle. Given a
    `path_length`, `path` lists up to that many nodes of the chain, starting with the node itself.
    """
    start, extend = "", ""
    if path_length:
        start = ", 'path', array(node_id)"
        extend = f", 'path', slice(_climb.path || _up.path, 1, {path_length})"
    jump = expr(
        "named_struct('top', _up.top, 'above', _up.above, 'depth', _climb.depth + _up.depth + 1,"
        f" 'orphaned', _up.orphaned{extend})"
    )
    climbed = (
        when(~expr(_UNRESOLVED_CONDITION), col("_climb"))
        .when(expr("_up IS NULL"), col("_climb").withField("orphaned", lit(True)))
        .otherwise(jump)
    )
    state = nodes.selectExpr(
        "struct(*) AS _node",
        f"named_struct('top', node_id, 'above', parent_id, 'depth', 0, 'orphaned', false{start}) AS _climb",
    )
    reach = 1
    while True:
        # The state is pinned under other names, so that it can be joined to itself as the node `_next` above.
        known = Lookup(
            state.selectExpr(
                "_node.node_id AS _next", "_climb AS _up", "_node AS _row"
            ),
            "_next",
            climbing=expr("count_if(_up.above IS NOT NULL AND NOT _up.orphaned)"),
            longest=expr(
                "max(CASE WHEN _up.orphaned THEN _up.depth + 1 WHEN _up.above IS NULL THEN _up.depth END)"
            ),
        )
        state = known.table.selectExpr("_row AS _node", "_up AS _climb")
        # A chain that ends has a part of every shorter length. If none fills the reach, the rest never end.
        if not known.figures["climbing"] or (known.figures["longest"] or 0) < reach - 1:
            return state.select("_node.*", "_climb")
        # Finished nodes go around a shuffle. Around a broadcast, that union would only double the partitions.
        jumps, moving = (
            (_JUMPS_PER_BROADCAST, state)
            if known.is_small
            else (1, state.filter(_UNRESOLVED_CONDITION))
        )
        for _ in range(jumps):
            joined = known.join(moving.selectExpr("*", "_climb.above AS _next"))
            moving = joined.select("_node", climbed.alias("_climb"))
        state = (
            moving
            if known.is_small
            else state.filter(f"NOT ({_UNRESOLVED_CONDITION})").unionByName(moving)
        )
        reach *= jumps + 1


def node_roots(nodes: DataFrame) -> DataFrame:
    """The nodes that reach a root, with `root_id` and `depth`."""
    rooted = _traverse_ancestors(nodes).filter("_climb.above IS NULL")
    return rooted.selectExpr("*", "_climb.top AS root_id", "_climb.depth").drop(
        "_climb"
    )


def node_paths(nodes: DataFrame, length: int = _UNBOUNDED_PATH_LENGTH) -> DataFrame:
    """The nodes that reach a root, with `path`: the ids from the node itself up to that root, or the first `length`."""
    rooted = _traverse_ancestors(nodes, length).filter("_climb.above IS NULL")
    return rooted.selectExpr("*", "_climb.path").drop("_climb")


def truncated_paths(nodes: DataFrame) -> DataFrame:
    """`node_paths` with only the nearest ancestors, so that the table's size does not depend on the depth."""
    return node_paths(nodes, 1 + MAX_NEAR_ANCESTORS)


def rooted_paths(nodes: DataFrame) -> DataFrame:
    """`near_paths` with the `root_id` of `node_roots`, from one climb."""
    rooted = _traverse_ancestors(nodes, 1 + MAX_NEAR_ANCESTORS).filter(
        "_climb.above IS NULL"
    )
    return rooted.selectExpr("*", "_climb.path", "_climb.top AS root_id").drop("_climb")


class Ancestry:
    """Aggregates over each node's subtree or over its ancestors, at a cost that grows with the log of the depth.

    `paths` comes from `near_paths`; the columns `by` tell apart forests that reuse node ids. With n
    `NEAR_ANCESTORS`, deep trees get further `strides`: tables of paths that list every n-th ancestor, every n*n-th,
    and so on. Like the digits of a number, one of the first n entries of each path leads to any ancestor in
    exactly one way. If the length of the `longest` path is known, pass it to save a job.
    """

    def __init__(
        self, paths: DataFrame, by: Sequence[str] = (), longest: float = math.inf
    ):
        self.by, self.key = list(by), [*by, "node_id"]
        self.strides = [paths.select(*self.key, "path")]
        goes_on = F.size("path") > MAX_NEAR_ANCESTORS
        while (
            longest > MAX_NEAR_ANCESTORS
            and not self.strides[-1].filter(goes_on).isEmpty()
        ):
            far_parent = when(
                goes_on, struct(*by, col("path")[MAX_NEAR_ANCESTORS].alias("node_id"))
            )
            links = self.strides[-1].select(
                struct(*self.key).alias("node_id"), far_parent.alias("parent_id")
            )
            self.strides.append(
                truncated_paths(links).selectExpr("node_id.*", "path.node_id AS path")
            )

    @staticmethod
    def steps(paths: DataFrame) -> DataFrame:
        """One row for each `node_id` within one stride of `source_id`, `dist` entries along its path."""
        step = f"posexplode(slice(path, 1, {MAX_NEAR_ANCESTORS})) AS (dist, node_id)"
        return paths.selectExpr(
            *quoted_columns(paths, "node_id", "path"), "node_id AS source_id", step
        )

    def over_subtrees(
        self, rows: DataFrame, *apart_by: str, **aggregates: Column
    ) -> DataFrame:
        """For each node, aggregates of the `rows` of its subtree, where `dist` counts the levels climbed.

        Each aggregate is applied to its own results again, so it must be named after the column that it reads.
        """
        named = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        for power, paths in enumerate(self.strides):
            climbed = self.steps(Lookup(paths, *self.key).join(rows, "inner"))
            in_levels = climbed.withColumn(
                "dist", col("dist") * MAX_NEAR_ANCESTORS**power
            )
            rows = in_levels.groupBy(*self.key, *apart_by).agg(*named)
        return rows

    def over_ancestors(self, nodes: DataFrame, **aggregates: Column) -> DataFrame:
        """The same over each node and all above it, from a table with one row for every node."""
        named = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        for paths in self.strides:
            above = Lookup(nodes, *self.key).join(self.steps(paths), "inner")
            nodes = above.groupBy(*self.by, col("source_id").alias("node_id")).agg(
                *named
            )
        return nodes


def with_depth_first_order(paths: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `root_id`, `depth` and a `place` that sorts each tree of `near_paths` depth first, siblings by id.

    Where paths are whole, they are that order. Otherwise a node's place is its parent's, plus one, plus the sizes
    of the subtrees of its earlier siblings.
    """
    ancestry = Ancestry(paths, by)
    root = "element_at(path, -1) AS root_id"
    if len(ancestry.strides) == 1:
        return paths.selectExpr(
            "*", root, "array_size(path) - 1 AS depth", "reverse(path) AS place"
        )
    key, near = ancestry.key, ancestry.strides[0]
    sizes = ancestry.over_subtrees(
        near.select(*key, lit(1).alias("size")), size=F.sum("size")
    )
    nodes = materialize(
        near.join(sizes, key).selectExpr("*", "get(path, 1) AS parent_id")
    )
    siblings = Series(
        nodes.filter("parent_id IS NOT NULL"),
        order=("node_id",),
        keys=(*by, "parent_id"),
    )
    so_far = coalesce("earlier", lit(0)) + F.sum("size").over(siblings.so_far)
    children = siblings.rows(earlier=PrefixAggregate(F.sum("size"), F.sum)).select(
        *key, lit(1).alias("depth"), (so_far - col("size") + 1).alias("place")
    )
    roots = nodes.filter("parent_id IS NULL").selectExpr(
        *key, root, "0 AS depth", "0L AS place"
    )
    placed = ancestry.over_ancestors(
        roots.unionByName(children, allowMissingColumns=True),
        root_id=F.max("root_id"),
        depth=F.sum("depth").cast("int"),
        place=F.sum("place"),
    )
    return materialize(paths.join(placed, key))


def with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `root_id` from `node_roots` to rows that have a `node_id`, dropping those that reach no root."""
    return Lookup(roots.select("node_id", "root_id"), "node_id").join(rows, "inner")


def portfolio_ancestors(nodes: DataFrame) -> DataFrame:
    """Each rooted node paired with every portfolio that it counts towards, itself included at `dist` 0."""
    return (
        node_paths(nodes.select("node_id", "parent_id"))
        .selectExpr(
            "node_id",
            "array_size(path) - 1 AS depth",
            "posexplode(path) AS (dist, ancestor_id)",
        )
        .selectExpr("node_id", "ancestor_id", "dist", "dist = depth AS is_root")
    )


def _find_cycle_nodes(jumps: DataFrame) -> DataFrame:
    """Of nodes that never reach an end, those on a cycle. `target` is a fixed number of links above each.

    Jumping maps each cycle onto itself and moves all other nodes closer to one. So keep the nodes that
    are jumped to, double the jump, and stop when none drops out.
    """
    size = None
    while True:
        known = Lookup(
            jumps.selectExpr("node_id AS target", "target AS onward"),
            "target",
            size=count("*"),
        )
        jumps = known.table.selectExpr("target AS node_id", "onward AS target")
        if known.figures["size"] in (0, size):
            return jumps.select("node_id")
        size = known.figures["size"]
        landed = known.join(jumps.select("target").distinct()).selectExpr(
            "target AS node_id", "onward AS target"
        )
        jumps = known.join(landed).selectExpr("node_id", "onward AS target")


def hierarchy_audit(nodes: DataFrame, positions: DataFrame) -> DataFrame:
    """The `status` of every node that either table names, to show what a roll-up would miss.

    A node is 'rooted', 'orphaned' (under a missing parent), 'in_cycle', 'under_cycle', or 'unknown' if
    only positions name it.
    """
    climbed = _traverse_ancestors(nodes.select("node_id", "parent_id"))
    endless = climbed.filter(_UNRESOLVED_CONDITION).selectExpr(
        "node_id", "_climb.above AS target"
    )
    status = """CASE WHEN _climb IS NULL THEN 'unknown' WHEN _climb.above IS NULL THEN 'rooted'
                     WHEN _climb.orphaned THEN 'orphaned' WHEN looped THEN 'in_cycle' ELSE 'under_cycle' END"""
    return (
        climbed.join(
            _find_cycle_nodes(endless).selectExpr("node_id", "true AS looped"),
            "node_id",
            "left",
        )
        .join(
            positions.groupBy("node_id").agg(count("*").alias("held")),
            "node_id",
            "full",
        )
        .selectExpr(
            "node_id",
            f"{status} AS status",
            "if(_climb.above IS NULL, _climb.top, NULL) AS root_id",
            "if(_climb.above IS NULL, _climb.depth, NULL) AS depth",
            "coalesce(held, 0) AS position_count",
        )
    )
