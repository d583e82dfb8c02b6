"""Group the words in a corpus with their more frequent spelling variants.

Words are indexed in the frequency-vector trie from `letter_trie`, which is range-partitioned into shards of adjacent
leaves. Each leaf searches the top of the trie locally and is routed to the shards within its distance budget. Each
shard continues the search down to its leaves and verifies candidate word pairs character by character.

Oversized leaves, such as one holding all anagrams of a word, skip pairwise comparison. Their words, and the words
that reach them, are joined on gap hashes (hashes of the characters around an edit position). Both paths are exact.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickfolio.functions.columns import unique_column_name
from tickfolio.llm.letter_trie import (
    EncodedWords,
    find_reachable_leaves,
    find_reachable_shards,
)
from tickfolio.llm.tables import (
    select_id_and_text,
    repartition_if_small,
    row_join_key,
    sanitize_text,
)
from tickfolio.llm.text import counts_to_offsets, concat_ranges
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize, materialize_with_metrics
from tickfolio.plans.sizes import repartition_for_fanout

#: ASCII and Latin-1 letters, as the body of a regex character class.
LETTERS = r"A-Za-zÀ-ÿ"

_PAIR_BATCH_SIZE = 1 << 17
# Query words per task, as a multiple of the shard size. A shard that receives more is searched by several tasks.
_QUERY_TO_SHARD_RATIO = 8
# Words are never empty, so the empty string is a safe placeholder for the words of an oversized leaf.
_OVERSIZED_LEAF_MARKER = "array(struct('' AS word, 0L AS n))"
_PAIR_SCHEMA = pa.schema(
    {side: pa.struct({"word": pa.string(), "n": pa.int64()}) for side in "ab"}
)
_ASCII_UPPER_TABLE = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def extract_words(
    documents: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal sequence of at least `min_length` `letters`, with A-Z lower-cased.

    Texts and words may be any length. NULL and empty texts yield no words, duplicate rows are not deduplicated,
    ids are passed through, and other columns are ignored.
    """
    tokens = explode(
        regexp_extract_all("text", lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0)
    )
    return (
        select_id_and_text(documents)
        .select("doc_id", tokens.alias("run"))
        .select("doc_id", _ascii_lower("run").alias("word"))
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Build the vocabulary: each `word` with at least `min_length` code points and a count `n` >= `min_count`."""
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # Making the length filter depend on the count prevents pushdown, which would evaluate it for every occurrence.
    return word_counts.where(when(col("n") >= min_count, length("word") >= min_length))


def find_near_pairs(
    vocabulary: DataFrame, shard_words: int = 50_000, leaf_words: int = 256
) -> DataFrame:
    """Return each word pair at Levenshtein distance 1 (in code points) once, as structs `a` and `b` of (word, n).

    `vocabulary` has `word` and its count `n`. Counts for duplicate words are summed, a NULL count is 0, and NULL and
    empty words are ignored. Each trie shard holds about `shard_words` words, and a leaf with more than `leaf_words`
    is treated as oversized. Neither setting affects the result.
    """
    return _find_near_pairs(*_index_vocabulary(vocabulary), shard_words, leaf_words)


def group_variants(
    vocabulary: DataFrame,
    min_frequency_ratio: float = 2,
    shard_words: int = 50_000,
    leaf_words: int = 256,
) -> DataFrame:
    """Return each `word` with its `form`, `root`, count `n`, neighbour count `n_near` and form count `form_n`.

    The form is the word's most frequent neighbour from `find_near_pairs`, with ties broken by code point order. It is
    NULL unless that neighbour is both more frequent than the word and at least `min_frequency_ratio` times as
    frequent. The root is the end of the chain of forms; a word without a form is its own root. Other columns are
    ignored, and empty input returns no rows.
    """
    words, num_words = _index_vocabulary(vocabulary)
    neighbours = (
        _find_near_pairs(words, num_words, shard_words, leaf_words)
        .selectExpr("stack(2, a.word, b, b.word, a) AS (word, other)")
        .groupBy("word")
        .agg(
            count("*").alias("n_near"),
            expr("min(struct(-other.n AS rank, other.word)) AS best"),
        )
    )
    best_n = -col("best.rank")
    is_dominant = (best_n > col("n")) & (best_n >= col("n") * min_frequency_ratio)
    with_forms = materialize(
        words.join(neighbours.hint("merge"), "word", "left").select(
            "word",
            when(is_dominant, col("best.word")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(is_dominant, best_n).alias("form_n"),
        )
    )
    with_roots = with_forms.join(
        _resolve_roots(with_forms).hint("merge"), "word", "left"
    )
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def normalize_spelling(
    documents: DataFrame, variants: DataFrame, letters: str = LETTERS
) -> DataFrame:
    """Replace each token (a maximal sequence of `letters`) that matches a `word` in `variants` with its `root`.

    All-caps and initial capitals are preserved; as in grouping, case handling covers only A-Z. If a word has several
    roots, the first in code point order is used. NULL and empty roots are ignored. Texts of any length are rewritten
    in one pass. Texts with no variants, including NULL and empty ones, are unchanged, as are all other columns.
    Ids may be NULL or duplicated, every row is preserved, and empty input returns no rows.
    """
    key_col, replacements_col = (
        unique_column_name(name, documents) for name in ("_identity", "_changes")
    )
    pattern = f"[{letters}]+"

    def rewrite_batch(texts: pa.Array, replacement_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), replacement_lists.to_pylist())
        return pa.array(
            [
                replacements and _rewritten(text, pattern, replacements)
                for text, replacements in pairs
            ],
            pa.string(),
        )

    roots = (
        variants.where("root NOT IN (word, '')")
        .groupBy("word")
        .agg(F.min("root").alias("root"))
    )
    tokens = (
        repartition_if_small(documents.select("doc_id", "text"))
        .select(row_join_key().alias(key_col), sanitize_text().alias("text"))
        .select(
            key_col,
            explode(array_distinct(regexp_extract_all("text", lit(pattern), 0))).alias(
                "run"
            ),
        )
        .withColumn("word", _ascii_lower("run"))
    )
    misspellings = Lookup(roots, "word").join(tokens, "inner").groupBy(key_col)
    replacement_lookup = Lookup(
        misspellings.agg(collect_set(struct("run", "root")).alias(replacements_col)),
        key_col,
    )
    # Send only the texts that need replacements to the Python worker.
    rewritten = arrow_udf(rewrite_batch, "string")(
        when(col(replacements_col).isNotNull(), sanitize_text()), replacements_col
    )
    with_replacements = replacement_lookup.join(
        documents.withColumn(key_col, row_join_key())
    )
    return with_replacements.withColumn("text", coalesce(rewritten, "text")).drop(
        key_col, replacements_col
    )


def _rewritten(text: str, pattern: str, replacements: list[dict[str, str]]) -> str:
    spellings = {
        entry["run"]: _match_case(entry["run"], entry["root"]) for entry in replacements
    }
    return re.sub(pattern, lambda match: spellings.get(match[0], match[0]), text)


def _match_case(token: str, root: str) -> str:
    is_upper = [letter.isupper() for letter in token if letter in string.ascii_letters]
    if len(is_upper) > 1 and all(is_upper):
        return root.translate(_ASCII_UPPER_TABLE)
    return (
        root[0].translate(_ASCII_UPPER_TABLE) + root[1:]
        if token[0] in string.ascii_uppercase
        else root
    )


def _ascii_lower(column: str) -> Column:
    """Lower-case A-Z only. `lower` is much faster, but also changes non-ASCII letters, so use it only on ASCII words."""
    translated = translate(column, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(column) == length(column), lower(column)).otherwise(
        translated
    )


def _index_vocabulary(vocabulary: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct words with their count `n`, `id` and frequency `vector`, plus the number of words."""
    vector_udf = arrow_udf(
        lambda words: pa.array(EncodedWords.of(words).vectors()), "long"
    )
    words, metrics = materialize_with_metrics(
        vocabulary.where("word != ''")
        .groupBy(make_valid_utf8("word").alias("word"))
        .agg(expr("coalesce(sum(bigint(n)), 0) AS n"))
        .select(
            "*",
            monotonically_increasing_id().alias("id"),
            vector_udf("word").alias("vector"),
        ),
        words=count("*"),
    )
    return words, metrics["words"]


def _find_near_pairs(
    words: DataFrame, num_words: int, shard_words: int, leaf_words: int
) -> DataFrame:
    oversized_counts = words.groupBy("vector").count().where(col("count") > leaf_words)
    oversized = Lookup(
        oversized_counts.selectExpr("vector", "true AS crowded"),
        "vector",
        leaves=count("*"),
    )
    regular_words = oversized.join(words, "left_anti")
    leaves = regular_words.groupBy("vector").agg(
        collect_list(struct("word", "n")).alias("members")
    )
    leaves = materialize(
        leaves.union(oversized.table.selectExpr("vector", _OVERSIZED_LEAF_MARKER))
    )

    pairs = _find_trie_pairs(
        leaves,
        _cuts(regular_words, num_words, shard_words),
        _QUERY_TO_SHARD_RATIO * shard_words,
    )
    if not oversized.figures["leaves"]:
        return pairs
    pairs = materialize(pairs)
    has_marker = expr("a.word = '' OR b.word = ''")
    query_words = (
        pairs.where(has_marker).selectExpr("a.word || b.word AS word").distinct()
    )
    candidates = words.join(query_words, "word", "left_semi").withColumn(
        "crowded", lit(False)
    )
    return pairs.where(~has_marker).union(
        _find_oversized_leaf_pairs(
            candidates.unionByName(oversized.join(words, "inner"))
        )
    )


def _cuts(words: DataFrame, num_words: int, shard_words: int) -> np.ndarray:
    """Return the lower bound of each shard after the first. Like range partition bounds, these ship with the tasks."""
    num_shards = max(math.ceil(num_words / shard_words), 2)
    quantiles = words.approxQuantile(
        "vector", [n / num_shards for n in range(1, num_shards)], 0.1 / num_shards
    )
    return np.unique(
        np.array([min(int(vector), 2**63 - 1) for vector in quantiles], np.int64)
    )


def _find_trie_pairs(
    leaves: DataFrame, shard_bounds: np.ndarray, queries_per_task: int
) -> DataFrame:
    """Find word pairs using the trie. Each leaf is indexed in one `home` shard and queries every reachable shard."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].to_numpy()
            rows, shards = find_reachable_shards(vectors, shard_bounds)
            is_home_shard = (
                shards == np.searchsorted(shard_bounds, vectors, "right")[rows]
            )
            for chunk in np.array_split(
                np.arange(len(rows)), len(rows) // max(len(batch), 1) + 1
            ):
                routed = batch.take(rows[chunk]).append_column(
                    "shard", pa.array(shards[chunk])
                )
                yield routed.append_column("home", pa.array(is_home_shard[chunk]))

    def route_to_shards(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            route_batches, f"{df.schema.toDDL()}, shard long, home boolean"
        )

    queries_by_shard = route_to_shards(
        leaves.selectExpr("vector", "size(members) AS words")
    ).groupBy("shard")
    salt_counts = Lookup(
        queries_by_shard.agg(ceil(F.sum("words") / queries_per_task).alias("lanes")),
        "shard",
    )
    salted = (
        salt_counts.join(route_to_shards(leaves))
        .selectExpr("*", "pmod(xxhash64(vector), lanes) AS own_lane")
        .selectExpr(
            "*", "explode(if(home, sequence(0L, lanes - 1), array(own_lane))) AS lane"
        )
        .selectExpr(
            "shard", "lane", "vector", "members", "home", "lane = own_lane AS seeks"
        )
    )
    return (
        repartition_for_fanout(salted, "shard", "lane")
        .groupBy("shard", "lane")
        .applyInArrow(_search_shard, from_arrow_schema(_PAIR_SCHEMA))
    )


def _search_shard(leaves: pa.Table) -> pa.Table:
    """Match query leaves against one shard's indexed leaves and verify the candidate word pairs."""
    leaves = leaves.sort_by("vector")
    vectors = leaves["vector"].to_numpy()
    members = leaves["members"].combine_chunks()
    query_rows, indexed_rows = (
        np.flatnonzero(leaves[flag].to_numpy()) for flag in ("seeks", "home")
    )
    entries = members.flatten()
    sizes = members.value_lengths().to_numpy().astype(np.int64)
    encoded_words = EncodedWords.of(entries.field("word"))
    offsets = counts_to_offsets(sizes)
    is_marker = encoded_words.lengths == 0

    pairs = [np.zeros((2, 0), np.int64)]
    for queries, matches in find_reachable_leaves(
        vectors[query_rows], vectors[indexed_rows]
    ):
        for a, b in _iter_word_pairs(
            query_rows[queries], indexed_rows[matches], offsets, sizes
        ):
            keep_mask = encoded_words.one_edit_apart(a, b) | (
                is_marker[a] != is_marker[b]
            )
            pairs.append(np.stack((a[keep_mask], b[keep_mask])))
    return pa.table(
        [entries.take(side) for side in np.hstack(pairs)], schema=_PAIR_SCHEMA
    )


def _iter_word_pairs(
    left: np.ndarray, right: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand leaf pairs into word index pairs, in batches of bounded size."""
    batch_ids = np.cumsum(sizes[left] * sizes[right]) // _PAIR_BATCH_SIZE
    for batch in np.split(np.arange(len(left)), np.flatnonzero(np.diff(batch_ids)) + 1):
        left_words = concat_ranges(offsets[left[batch]], sizes[left[batch]])
        right_leaves = np.repeat(right[batch], sizes[left[batch]])
        # Within the same leaf, pair each word only with earlier words.
        pair_counts = np.minimum(
            sizes[right_leaves], left_words - offsets[right_leaves]
        )
        yield np.repeat(left_words, pair_counts), concat_ranges(
            offsets[right_leaves], pair_counts
        )


def _find_oversized_leaf_pairs(candidates: DataFrame) -> DataFrame:
    """Find near pairs with at least one word in an oversized leaf. At most one word per letter shares a gap key."""

    def explode_gap_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, word_indices = EncodedWords.of(batch["word"]).gap_hashes()
            yield batch.drop_columns("word").take(word_indices).append_column(
                "gap", pa.array(hashes)
            )

    candidates = materialize(candidates)
    gap_keys = candidates.select("id", "crowded", "word").mapInArrow(
        explode_gap_hashes, "id long, crowded boolean, gap long"
    )
    oversized_keys = gap_keys.where("crowded").selectExpr("gap", "id AS a_id")
    pairs = (
        oversized_keys.join(gap_keys.hint("merge"), "gap")
        .where("NOT crowded OR a_id < id")
        .selectExpr("a_id", "id AS b_id")
    )
    pairs = pairs.distinct()
    for side in "ab":
        side_words = candidates.selectExpr(
            f"id AS {side}_id", f"struct(word, n) AS {side}"
        )
        pairs = pairs.join(side_words.hint("merge"), f"{side}_id")
    return pairs.where(levenshtein("a.word", "b.word", 1) == 1).select("a", "b")


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each word that has a form by pointer jumping, doubling the hops on each iteration."""
    links = with_forms.where("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while True:
        pointers = Lookup(
            links.selectExpr("word AS root", "root AS onward", "moved"),
            "root",
            moved=count_if("moved"),
        )
        links = pointers.table.selectExpr("root AS word", "onward AS root")
        if not pointers.figures["moved"]:
            return links
        joined = pointers.shuffled().join(links)
        # A word has converged once its target has no form or has itself converged.
        links = joined.selectExpr(
            "word", "coalesce(onward, root) AS root", "coalesce(moved, false) AS moved"
        )
