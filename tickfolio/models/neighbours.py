"""Approximate nearest neighbour search for symbols with correlated daily returns, avoiding an all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, pandas_udf, posexplode, row_number

from tickfolio.models.vectors import ReturnVectors, unit_return_vectors
from tickfolio.plans.scratch import materialize
from tickfolio.plans.series import Series
from tickfolio.plans.sizes import repartition_for_fanout

_SIGNATURE_BITS = 40
_SKETCH_ROWS = 256
_MIN_BLOCKS = 2


def correlated_symbols(
    ticks: DataFrame, k: int = 5, min_days: int = 40, block_size: int = 2_000
) -> DataFrame:
    """For each symbol, find the `k` other symbols with the highest correlation of daily returns."""
    return nearest_neighbours(unit_return_vectors(ticks, min_days), k, block_size)


def nearest_neighbours(vectors: ReturnVectors, k: int, block_size: int) -> DataFrame:
    """Return each vector's top `k` neighbours, ranked by `place`. Correlations are exact; the search is approximate.

    Symbols are sorted several times, each time by a different random-hyperplane LSH signature (Charikar, 2002),
    so that similar symbols sort close together. Each ordering is split into blocks of at most `block_size`, and
    one matrix product per block yields its top candidates. Blocks are split by rank, which avoids skew when
    many symbols are similar.
    """
    if block_size < 2 * (k + 1):
        raise ValueError(f"blocks of {block_size} are too small to find {k} neighbours")
    # Each block must be large enough to give every member k neighbours.
    num_blocks = max(
        1,
        math.ceil(vectors.count / block_size),
        min(_MIN_BLOCKS, vectors.count // (k + 1)),
    )
    signatures = _compute_signatures(
        vectors, line_ups=math.ceil(3 * math.log2(num_blocks)) + 4
    )
    orderings = Series(
        signatures,
        order=("signature", "symbol"),
        keys=("line_up",),
        longest=vectors.count,
    )
    ranks = orderings.own_rows(orderings.numbered_rows())
    block_id = expr(
        f"((row_no - 1) * {num_blocks}) div {max(vectors.count, 1)} AS block"
    )
    block_vectors = ranks.select("symbol", "line_up", block_id).join(
        vectors.rows, "symbol"
    )

    def find_block_neighbours(block_pdf):
        symbols = block_pdf["symbol"].to_numpy()
        matrix = np.stack(block_pdf["vector"].to_numpy())
        effective_k = min(k, len(symbols) - 1)
        similarities = matrix @ matrix.T
        np.fill_diagonal(similarities, -np.inf)
        row_idx = np.repeat(np.arange(len(symbols)), effective_k)
        top_idx = np.argpartition(-similarities, effective_k, axis=1)[
            :, :effective_k
        ].ravel()
        correlations = similarities[row_idx, top_idx].clip(-1, 1)
        return pd.DataFrame(
            {
                "symbol": symbols[row_idx],
                "neighbour": symbols[top_idx],
                "correlation": correlations,
            }
        )

    rank_window = Window.partitionBy("symbol").orderBy(desc("correlation"), "neighbour")
    return (
        repartition_for_fanout(block_vectors, "line_up", "block")
        .groupBy("line_up", "block")
        .applyInPandas(
            find_block_neighbours, "symbol string, neighbour string, correlation double"
        )
        .groupBy("symbol", "neighbour")
        .agg(F.max("correlation").alias("correlation"))
        .select(
            "symbol",
            "neighbour",
            row_number().over(rank_window).alias("place"),
            "correlation",
        )
        .where(col("place") <= k)
    )


def _build_sketch(vectors: ReturnVectors) -> np.ndarray:
    """Build a CountSketch of the vectors, which approximately preserves their directions of variance.

    Vectors are hashed into buckets and summed with random signs. Integer sums make the result independent of
    row order.
    """
    cells = (
        vectors.rows.selectExpr(
            "xxhash64(symbol) AS lot", "posexplode(vector) AS (place, value)"
        )
        .groupBy(expr(f"pmod(lot, {_SKETCH_ROWS}) AS row"), "place")
        .agg(expr("sum(try_cast(signum(lot) * value * 1e9d AS long)) AS total"))
        .toArrow()
    )
    sketch = np.zeros((_SKETCH_ROWS, len(vectors.calendar)))
    sketch[cells["row"].to_numpy(), cells["place"].to_numpy()] = (
        cells["total"].fill_null(0).to_numpy()
    )
    return sketch


def _compute_signatures(vectors: ReturnVectors, line_ups: int) -> DataFrame:
    """Compute an LSH `signature` per symbol and ordering (`line_up`), sampling hyperplanes from the vectors' sketch."""
    random_weights = np.random.default_rng(0).standard_normal(
        (_SKETCH_ROWS, line_ups * _SIGNATURE_BITS)
    )
    normals = _build_sketch(vectors).T @ random_weights
    bit_values = 1 << np.arange(_SIGNATURE_BITS)

    def hash_batch(batch):
        bits = (np.stack(batch.to_numpy()) @ normals > 0).reshape(
            len(batch), line_ups, _SIGNATURE_BITS
        )
        return pd.Series(list(bits @ bit_values))

    signatures = posexplode(pandas_udf(hash_batch, "array<long>")("vector")).alias(
        "line_up", "signature"
    )
    return materialize(vectors.rows.select("symbol", signatures))
