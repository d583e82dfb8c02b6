"""Portfolio tables updated incrementally from ticks and uploads."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, struct, when

from tickfolio.functions.money import (
    TOTAL_TYPE,
    ExactSumAggregator,
    subtract_amounts,
    max_abs_amount,
    add_totals,
)
from tickfolio.functions.numbers import finite_or_null
from tickfolio.operators.feeds import concat_tables
from tickfolio.operators.hierarchy import (
    Ancestry,
    truncated_paths,
    rooted_paths,
    with_root,
)
from tickfolio.operators.rolling import DEFAULT_WINDOW
from tickfolio.operators.rollup import roll_up
from tickfolio.operators.ticks import series_ticks
from tickfolio.operators.valuation import position_metrics
from tickfolio.operators.versions import VERSION_ORDER
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.steps import run_concurrently
from tickfolio.sources.portfolio_json import PortfolioDocuments
from tickfolio.streaming.restated import SymbolRisk
from tickfolio.streaming.standing import StaticTable, collect_bucket_ids
from tickfolio.streaming.tables import AppendTable, KeyedTable
from tickfolio.streaming.updater import Updater

_HOLDING_COLUMNS = ("position_id", "node_id", "symbol", "quantity")
_VALUE_PRICE_COLUMNS = {"new_worth": "price", "old_worth": "old_price"}


class PortfolioValues(Updater):
    """Maintain the market value of every rooted node in static portfolios from a tick stream.

    Positions are stored by symbol when the job is first set up, and only those whose symbol has a newer tick are
    read and revalued. The value deltas are rolled up the hierarchy and added to the stored totals, which
    accumulate no rounding error because they are whole cents.
    """

    def __init__(
        self, spark: SparkSession, folder: str, nodes: DataFrame, positions: DataFrame
    ):
        prices_schema = "symbol string, ts timestamp_ntz, seq long, price double"
        values_schema = (
            f"node_id long, total {TOTAL_TYPE}, unvalued long, as_of timestamp_ntz"
        )
        self.ancestry = Ancestry(truncated_paths(nodes.select("node_id", "parent_id")))
        self.positions = StaticTable(
            spark,
            f"{folder}/positions",
            "symbol",
            lambda: positions.select(*_HOLDING_COLUMNS),
        )
        self.largest_quantity = max_abs_amount(self.positions.rows, "quantity")
        self.prices = KeyedTable(spark, f"{folder}/prices", prices_schema, ["symbol"])
        self.values = KeyedTable(spark, f"{folder}/values", values_schema, ["node_id"])
        super().__init__(folder, self.values)

    def update(self, df: DataFrame, load_id: int) -> None:
        tick = struct("ts", "seq", "price")
        price_updates = Lookup(
            concat_tables(
                series_ticks(df),
                self.prices.current(load_id).withColumn("previous", tick),
            )
            .groupBy("symbol")
            .agg(F.max(tick).alias("latest"), F.max("previous").alias("previous"))
            .filter("NOT (latest <=> previous)")
            .selectExpr("symbol", "latest.*", "previous.price AS old_price"),
            "symbol",
            largest=expr("max(greatest(abs(price), abs(old_price)))"),
            buckets=collect_bucket_ids("symbol"),
        )
        self.prices.upsert(price_updates.table, load_id)

        # The initial load includes every node and position, since nothing has been counted yet.
        is_initial_load = self.next_load() == 0
        value_cols = {
            name: finite_or_null(col(price) * col("quantity"))
            for name, price in _VALUE_PRICE_COLUMNS.items()
        }
        positions = (
            price_updates.join(self.positions.rows)
            if is_initial_load
            else self.positions.matching(price_updates, "inner")
        )
        aggregator = ExactSumAggregator(
            self.largest_quantity * (price_updates.figures["largest"] or 0)
        )
        node_deltas = (
            positions.withColumns(value_cols)
            .groupBy("node_id")
            .agg(
                aggregator.minus(
                    aggregator.sum("new_worth"), aggregator.sum("old_worth")
                ).alias("change"),
                expr(
                    f"count({'*' if is_initial_load else 'old_worth'}) - count(new_worth) AS unvalued"
                ),
                F.max("ts").alias("as_of"),
            )
        )
        aggregations = {
            "change": aggregator.add("change"),
            "unvalued": F.sum("unvalued"),
            "as_of": F.max("as_of"),
        }
        if is_initial_load:
            node_deltas = concat_tables(
                node_deltas, self.ancestry.strides[0].select("node_id")
            )
        subtree_deltas = Lookup(
            self.ancestry.over_subtrees(node_deltas, **aggregations), "node_id"
        )
        stored_df = self.values.current(
            load_id, lambda values: subtree_deltas.join(values, "left_semi")
        )
        totals = subtree_deltas.table.join(
            stored_df.selectExpr("node_id", "struct(*) AS old"), "node_id", "left"
        ).select(
            "node_id",
            coalesce(add_totals("change", "old.total"), "change").alias("total"),
            expr("coalesce(unvalued, 0) + coalesce(old.unvalued, 0) AS unvalued"),
            greatest("as_of", "old.as_of").alias("as_of"),
        )
        self.values.upsert(totals, load_id)

    def result(self) -> DataFrame:
        total = when(col("unvalued") == 0, ExactSumAggregator().amount("total"))
        return self.values.current().select(
            "node_id", total.alias("total_value"), "as_of"
        )


class PortfolioRollup(Updater):
    """Maintain `symbol_risk` and `portfolio_rollup` by recomputing the trees that hold each load's symbols.

    During the initial load, the portfolios are stored by root, along with a symbol-to-root index.
    Later loads read only the affected trees.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        nodes: DataFrame,
        positions: DataFrame,
        window: int = DEFAULT_WINDOW,
    ):
        schema = "node_id long, total_value double, aggregate_volatility double, max_drawdown double"
        self._spark = spark
        self._portfolios = (
            nodes.select("node_id", "parent_id"),
            positions.select(*_HOLDING_COLUMNS),
        )
        self.symbols = SymbolRisk(spark, folder, window)
        self.nodes = KeyedTable(spark, f"{folder}/node_metrics", schema, ["node_id"])
        super().__init__(folder, self.nodes)

    @cached_property
    def _standing(self) -> tuple[StaticTable, StaticTable, StaticTable]:
        """Return the static tables: paths by root, positions by root, and the symbol-to-root index."""
        spark, folder, (nodes, positions_df) = (
            self._spark,
            self.folder,
            self._portfolios,
        )
        paths = StaticTable(
            spark,
            f"{folder}/paths",
            "root_id",
            lambda: rooted_paths(nodes).drop("parent_id"),
        )
        positions = StaticTable(
            spark,
            f"{folder}/positions",
            "root_id",
            lambda: with_root(positions_df, paths.rows),
        )
        symbol_roots = positions.rows.select("symbol", "root_id")
        return (
            paths,
            positions,
            StaticTable(spark, f"{folder}/holders", "symbol", symbol_roots.distinct),
        )

    def update(self, df: DataFrame, load_id: int) -> None:
        static_tables, _ = run_concurrently(
            self._spark,
            lambda: self._standing,
            lambda: self.symbols.update(df, load_id),
        )
        all_paths, all_positions, symbol_roots = static_tables
        paths = all_paths.rows
        positions = all_positions.rows
        if self.next_load() > 0:
            changed_symbols = Lookup(
                self.symbols.risk.changes(load_id).select("symbol"),
                "symbol",
                buckets=collect_bucket_ids("symbol"),
            )
            affected_roots = (
                symbol_roots.matching(changed_symbols).select("root_id").distinct()
            )
            root_lookup = Lookup(
                affected_roots, "root_id", buckets=collect_bucket_ids("root_id")
            )
            paths = all_paths.matching(root_lookup)
            positions = all_positions.matching(root_lookup)
        risk = self.symbols.risk.current(load_id + 1)
        self.nodes.upsert(roll_up(paths, position_metrics(positions, risk)), load_id)

    def result(self) -> DataFrame:
        return self.nodes.current()

    def changes_since(self, load_id: int) -> DataFrame:
        """Return `result` with each node's `previous_total` from before `load_id` and the `value_change` since."""
        previous = self.nodes.current(load_id).selectExpr(
            "node_id", "total_value AS previous_total"
        )
        change = subtract_amounts("total_value", "previous_total").alias("value_change")
        return (
            self.result()
            .join(previous, "node_id", "left")
            .select(
                "node_id",
                "previous_total",
                "total_value",
                change,
                "aggregate_volatility",
                "max_drawdown",
            )
        )


class PortfolioStore(Updater):
    """Store the nodes and positions of each portfolio's latest valid upload.

    A new version replaces the whole tree. A load becomes visible to readers only once it is committed to
    `versions`, which is written last, so the two tables always show the same version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        upload_schema = "file_name string, file_id long"
        key_cols = ["file_name"]
        nodes_schema = f"{upload_schema}, node_path string, parent_path string, depth int, name string"
        positions_schema = f"{upload_schema}, node_path string, pos_idx int, symbol string, quantity double"
        self.rejected = AppendTable(
            spark, f"{folder}/rejected_uploads", f"{upload_schema}, reason string"
        )
        self._nodes = KeyedTable(spark, f"{folder}/nodes", nodes_schema, key_cols)
        self._positions = KeyedTable(
            spark, f"{folder}/positions", positions_schema, key_cols
        )
        self.versions = KeyedTable(
            spark,
            f"{folder}/versions",
            f"{upload_schema}, received_at timestamp_ntz",
            key_cols,
        )
        super().__init__(folder, self.versions)

    def update(self, df: DataFrame, load_id: int) -> None:
        documents = PortfolioDocuments.from_archive(
            df.select("file_name", *VERSION_ORDER, "body")
        )
        new_file_ids = Lookup(
            concat_tables(
                documents.accepted().selectExpr("*", "true AS offered"),
                self.versions.current(load_id),
            )
            .groupBy("file_name")
            .agg(F.max(struct(*VERSION_ORDER, "offered")).alias("newest"))
            .filter("newest.offered")
            .select("newest.file_id"),
            "file_id",
        )
        new_versions = new_file_ids.join(documents.accepted(), "left_semi")
        self.rejected.append(documents.rejected(), load_id)
        self._nodes.upsert(new_file_ids.join(documents.nodes(), "left_semi"), load_id)
        # A version with no positions must still delete the previous version's positions.
        self._positions.upsert(
            new_file_ids.join(documents.positions(), "left_semi"),
            load_id,
            delete=new_versions,
        )
        self.versions.upsert(new_versions, load_id)

    def nodes(self) -> DataFrame:
        """Return the nodes of the current versions."""
        return self._nodes.current(self.next_load())

    def result(self) -> DataFrame:
        """Return the positions of the current versions."""
        return self._positions.current(self.next_load())

    def pending(self, uploads: DataFrame) -> DataFrame:
        """Return the uploads after the last stored or rejected one. Assumes uploads arrive in `file_id` order."""
        if self.next_load() == 0:
            return uploads
        processed_df = concat_tables(
            self.versions.versions(), self.rejected.read(before=self.next_load())
        )
        max_file_id = processed_df.agg(F.max("file_id")).first()[0]
        return (
            uploads
            if max_file_id is None
            else uploads.filter(col("file_id") > max_file_id)
        )
