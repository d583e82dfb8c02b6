"""Bucketed tick storage laid out for window functions, so rolling metrics need no shuffle or sampling.

Long series are split into `Series` slices once, at write time. Each slice is stored with its context rows, sorted, in
one bucket of a bucketed Parquet table, and the slice boundaries are stored alongside the table. Even a heavily skewed
symbol has its slices distributed across all buckets.

Every write creates a new version in a subdirectory, which is visible to readers only after it is committed. Old
versions are retained. An appended version contains only the new batch's ticks, uses the same bucketing, and lists the
earlier *parts* it depends on. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from tickfolio.functions.columns import quoted_columns, quoted
from tickfolio.operators.ticks import (
    normalize_prices,
    in_series,
    row_hash_sql,
    series_ticks,
)
from tickfolio.plans.moments import validate_window
from tickfolio.plans.scratch import (
    materialize,
    materialize_with_metrics,
    short_lived_pins,
)
from tickfolio.plans.series import (
    CONTEXT,
    FINAL,
    MAX_SLICES,
    SLICE,
    TICK_ORDER,
    Sample,
    Series,
    StoredSeries,
)
from tickfolio.plans.sizes import GROUP_ROWS_SETTING, get_int_setting
from tickfolio.sources import folders

#: Long enough for the usual short, medium and long windows.
DEFAULT_LOOKBACK = 200
ROWS_PER_BUCKET = 8_000_000
#: An append that would exceed this number of parts triggers a full rewrite.
MAX_PARTS = 64
#: A full rewrite is also triggered if the store or any slice would exceed this multiple of its planned tick count.
MAX_GROWTH = 4
_SLICES_PER_BUCKET = 4
_VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class _Layout:
    """Metadata for one store version. Fields with defaults are populated at commit time."""

    order: Sequence[str]
    lookback: int
    buckets: int
    buckets_are_fixed: bool
    slice_rows: int
    laid_out_ticks: int
    ticks: int
    last_load: int | None
    parts: Sequence[str] = ()
    most_cuts: int = 0
    row_schema: str = ""
    cut_schema: str = ""


class TickStore:
    """The latest committed version of the store in `folder`, used by the rolling, drawdown and risk operators.

    `order` is the sort order used at write time. Windows of up to `lookback` rows are computed without a shuffle;
    longer windows or a different order shuffle as for any other table. `parts` lists the subdirectories to read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        versions = _list_versions(spark, folder)
        if not versions:
            raise FileNotFoundError(f"{folder} holds no complete tick store")
        self._folder = folder
        self._version = f"{folder}/{versions[-1]}"
        self._layout = layout = _Layout(
            **json.loads(spark.read.text(f"{self._version}/layout").first()[0])
        )
        self.order = tuple(layout.order)
        self.lookback = layout.lookback
        self.parts = tuple(layout.parts)
        self._cuts = spark.read.schema(layout.cut_schema).parquet(
            f"{self._version}/cuts"
        )
        with _temp_catalog_entry(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({layout.row_schema}) USING parquet CLUSTERED BY (symbol, {SLICE})"
                f" SORTED BY (symbol, {SLICE}, {', '.join(map(quoted, self.order))}) INTO {layout.buckets} BUCKETS"
                " LOCATION :path",
                {
                    "path": folders.qualify_path(
                        spark, f"{folder}/{{{','.join(self.parts)}}}/rows"
                    )
                },
            )
            rows = spark.table(table_name).select("*")
        self._rows = (
            _refresh_final_flag(rows, self._cuts) if len(self.parts) > 1 else rows
        )

    @classmethod
    def write(
        cls,
        ticks: DataFrame,
        folder: str,
        lookback: int = DEFAULT_LOOKBACK,
        order: Sequence[str] = TICK_ORDER,
        buckets: int | None = None,
        load: int | None = None,
    ) -> TickStore:
        """Write all `ticks` with normalized prices and return the store. By default, `buckets` scales with row count.

        `load` is the ID of the last batch included in `ticks`; see `append`.
        """
        spark = ticks.sparkSession
        tick_count = ticks.count()
        buckets_are_fixed = bool(buckets)
        target_buckets = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(tick_count / ROWS_PER_BUCKET),
        )
        buckets = buckets or min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        # Several slices per bucket reduce skew. The other two bounds limit context row overhead and sample size.
        default_slice_rows = max(
            tick_count // (_SLICES_PER_BUCKET * buckets),
            math.isqrt(validate_window(lookback) * tick_count),
            32 * lookback,
        )
        slice_rows = max(
            get_int_setting(spark, GROUP_ROWS_SETTING, default_slice_rows),
            lookback + 1,
            MAX_GROWTH * tick_count // MAX_SLICES,
        )
        layout = _Layout(
            order,
            lookback,
            buckets,
            buckets_are_fixed,
            slice_rows,
            laid_out_ticks=tick_count,
            ticks=tick_count,
            last_load=load,
        )
        with short_lived_pins(spark):
            _commit_version(
                ticks,
                Series(
                    series_ticks(ticks, order), order, lookback, slice_rows=slice_rows
                ),
                folder,
                layout,
            )
        return cls(spark, folder)

    @classmethod
    def append(
        cls, ticks: DataFrame, folder: str, load: int | None = None
    ) -> TickStore:
        """Append `ticks` to the store in `folder` and return the store. Their columns must match the store's.

        Late-arriving ticks are always accepted. Only the new ticks are shuffled and written, unless exceeding
        `MAX_PARTS` or `MAX_GROWTH` triggers a full rewrite. Windows over multiple parts still need no shuffle,
        but require a local sort of each bucket.

        A batch whose `load` ID is not greater than the last committed ID is skipped, making retries idempotent. To
        ingest from a stream, call this in `foreachBatch` with the batch ID.
        """
        spark = ticks.sparkSession
        store = cls(spark, folder)
        schema = store.ticks().schema
        layout = store._layout
        if sorted(ticks.columns) != sorted(schema.names):
            raise ValueError(
                f"the store has the columns {schema.names}, not {ticks.columns}"
            )
        if None not in (load, layout.last_load) and load <= layout.last_load:
            return store
        with short_lived_pins(spark):
            new_ticks, metrics = materialize_with_metrics(
                normalize_prices(ticks).to(schema), ticks=count("*")
            )
            if not metrics["ticks"]:
                return store
            load = layout.last_load if load is None else load
            if store._add_part(
                new_ticks,
                replace(layout, ticks=layout.ticks + metrics["ticks"], last_load=load),
            ):
                return cls(spark, folder)
            return store._rewritten(store.ticks().union(new_ticks), load)

    @classmethod
    def compact(cls, spark: SparkSession, folder: str) -> TickStore:
        """Compact the store in `folder` into a single part with balanced, presorted slices, and return it."""
        store = cls(spark, folder)
        return (
            store._rewritten(store.ticks(), store._layout.last_load)
            if len(store.parts) > 1
            else store
        )

    def ticks(self) -> DataFrame:
        """Return the stored ticks as a plain DataFrame, excluding duplicated context rows."""
        return Series.own_rows(self._rows)

    def serves(self, lookback: int, order: Sequence[str]) -> bool:
        """Return whether the stored slices support windows with this lookback and sort order."""
        return tuple(order) == self.order and (
            lookback <= self.lookback or not self._layout.most_cuts
        )

    def series(self, with_strays: bool = False) -> StoredSeries:
        """Return the stored slices.

        Ticks missing a symbol or timestamp are excluded unless `with_strays` is set, which makes each its own series.
        """
        rows = self._rows if with_strays else self._rows.filter(f"{SLICE} >= 0")
        return StoredSeries(rows, self._cuts, self._layout.most_cuts, self.order)

    def _add_part(self, ticks: DataFrame, layout: _Layout) -> bool:
        """Commit `ticks` as a new part if the layout's limits allow it. Return whether the part was committed."""
        if (
            len(self.parts) >= MAX_PARTS
            or layout.ticks > MAX_GROWTH * layout.laid_out_ticks
        ):
            return False
        existing_extents = self._extents()
        series = self.series().continued(
            series_ticks(ticks, self.order),
            existing_extents,
            self.lookback,
            layout.slice_rows,
        )
        grouped_extents = existing_extents.unionByName(series.extents()).groupBy(
            "symbol", SLICE
        )
        extents, metrics = materialize_with_metrics(
            grouped_extents.agg(
                F.sum("_length").alias("_length"), F.max("_last").alias("_last")
            ),
            longest=F.max("_length"),
        )
        if (metrics["longest"] or 0) > MAX_GROWTH * layout.slice_rows:
            return False
        _commit_version(ticks, series, self._folder, layout, extents)
        return True

    def _extents(self) -> DataFrame:
        """Return the slice extents. The first append computes them in place; later ones read the last saved extents."""
        computed_extents = self.series().extents()
        if len(self.parts) == 1:
            return materialize(computed_extents)
        return computed_extents.sparkSession.read.schema(
            computed_extents.schema
        ).parquet(f"{self._version}/extents")

    def _rewritten(self, ticks: DataFrame, load: int | None) -> TickStore:
        buckets = self._layout.buckets if self._layout.buckets_are_fixed else None
        return self.write(ticks, self._folder, self.lookback, self.order, buckets, load)


def has_compatible_layout(
    ticks: DataFrame | TickStore, order: Sequence[str], lookback: int
) -> bool:
    """Return whether `ticks` is a store whose slices support this sort order and lookback."""
    return isinstance(ticks, TickStore) and ticks.serves(lookback, order)


def as_table(ticks: DataFrame | TickStore) -> DataFrame:
    """Return the ticks of a table or store as a DataFrame."""
    return ticks.ticks() if isinstance(ticks, TickStore) else ticks


def as_series(
    ticks: DataFrame | TickStore,
    order: Sequence[str],
    lookback: int = 0,
    sample: Sample | None = None,
) -> Series:
    """Return the ticks as a sliced `Series`, reusing stored slices if compatible and computing new ones otherwise."""
    if has_compatible_layout(ticks, order, lookback):
        return ticks.series()
    return Series(series_ticks(as_table(ticks), order), order, lookback, sample=sample)


def price_slices(ticks: DataFrame | TickStore, lookback: int = 0) -> Series:
    """Like `as_series`, but select only `seq`, `symbol`, `ts` and `price` to avoid collisions with operator columns."""
    columns = "seq", "symbol", "ts", "price"
    if not has_compatible_layout(ticks, TICK_ORDER, lookback):
        return as_series(as_table(ticks).select(*columns), TICK_ORDER, lookback)
    series = ticks.series()
    return series.of(series.table.select(*columns, SLICE, CONTEXT, FINAL))


def _commit_version(
    ticks: DataFrame,
    series: Series,
    folder: str,
    layout: _Layout,
    extents: DataFrame | None = None,
) -> None:
    """Commit `ticks`, sliced as in `series`, as a new version on top of the parts listed in `layout`."""
    spark = ticks.sparkSession
    order = layout.order
    buckets = layout.buckets
    # Each tick that belongs to no series gets its own slice with a negative ID.
    orphan_slice_sql = f"int(-1 - pmod({row_hash_sql(ticks)}, {2**31 - 1})) AS {SLICE}"
    orphan_ticks = normalize_prices(ticks.filter(~in_series(order)))
    rows = series.rows().unionByName(
        orphan_ticks.selectExpr(
            "*", orphan_slice_sql, f"false AS {CONTEXT}", f"true AS {FINAL}"
        )
    )

    latest_version = (_list_versions(spark, folder) or [f"{_VERSION_PREFIX}0"])[-1]
    part_name = f"{_VERSION_PREFIX}{int(latest_version.split('-')[1]) + 1:09d}-{uuid.uuid4().hex[:8]}"
    version_dir = f"{folder}/{part_name}"
    with _temp_catalog_entry(spark) as table_name:
        # Repartitioning by the bucket keys writes one file per bucket, which lets Spark rely on its sort order.
        writer = rows.repartition(buckets, "symbol", SLICE).write.bucketBy(
            buckets, "symbol", SLICE
        )
        path = folders.qualify_path(spark, f"{version_dir}/rows")
        writer.sortBy("symbol", SLICE, *order).saveAsTable(
            table_name, "parquet", path=path, maxRecordsPerFile=0
        )
    boundaries, max_boundary_count = series.cuts()
    boundaries.write.parquet(f"{version_dir}/cuts")
    if extents is not None:
        extents.write.parquet(f"{version_dir}/extents")
    schemas = {
        "row_schema": rows.schema.toNullable().toDDL(),
        "cut_schema": boundaries.schema.toNullable().toDDL(),
    }
    layout = replace(
        layout,
        parts=(*layout.parts, part_name),
        most_cuts=max_boundary_count,
        **schemas,
    )
    spark.range(1, numPartitions=1).select(lit(json.dumps(asdict(layout)))).write.text(
        f"{version_dir}/layout"
    )
    folders.mark_finished(spark, version_dir)


def _refresh_final_flag(rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Recompute `FINAL`. The broadcast side has unique join keys, so Spark drops the join if the flag is unused."""
    last_slices = boundaries.groupBy("symbol").agg(
        expr("max(array_size(_cuts)) div 2 AS _last_slice")
    )
    is_final = expr(f"{SLICE} < 0 OR {SLICE} = coalesce(_last_slice, 0)")
    return (
        rows.join(broadcast(last_slices), "symbol", "left")
        .withColumn(FINAL, is_final)
        .selectExpr(*quoted_columns(rows))
    )


def _list_versions(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        name
        for name in folders.list_committed_subdirs(spark, folder)
        if name.startswith(_VERSION_PREFIX)
    )


@contextmanager
def _temp_catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only through its catalog. The table is external, so dropping it preserves the files.
    """
    table_name = f"tickfolio_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
