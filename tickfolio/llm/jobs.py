"""Jobs that apply each corpus operator to a full table. Every job takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tickfolio.llm import secrets, spelling, topk, urls, warc
from tickfolio.llm.decontamination import benchmark_overlap
from tickfolio.llm.jaccard import JaccardJoin
from tickfolio.llm.language import identify_languages, train_language_model
from tickfolio.llm.license_templates import FAMILY_PHRASES, TEMPLATES
from tickfolio.llm.licenses import scan_licenses
from tickfolio.llm.likelihood import score_texts, train_text_model
from tickfolio.llm.merkle import MerkleManifest, compute_leaf_digests
from tickfolio.llm.mixing import SourceMix, assign_cyclic_weights
from tickfolio.llm.packing import pack_pieces, pack_with_ids
from tickfolio.llm.tables import read_table
from tickfolio.llm.tokens import tokenize_into_pieces
from tickfolio.plans.scratch import create_scratch_dir

SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
MIN_VARIANT_LENGTH = 5
CRAWL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def held_out(num_folds: int, fold: int = 2) -> Column:
    """Flag holdout documents using a checksum of `doc_id`. Documents with a NULL id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def build_packing_plan(
    documents: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each document piece to a sequence. Token ids are replaced by a checksum to avoid shuffling them."""
    pieces = (
        tokenize_into_pieces(documents, capacity)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, capacity)


def pack_tokens(documents: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Return the `build_packing_plan` output with each piece's `ids`, ready for `assemble_sequences`."""
    return pack_with_ids(
        tokenize_into_pieces(documents, capacity).withColumn("ids_crc32", crc32("ids")),
        capacity,
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five others with the highest inner product after quantization."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", topk.quantize("embedding").alias("vector")
    )
    return topk.top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack their pieces into as few training sequences as possible."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out of training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~held_out(4)))
    predictions = identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select("doc_id", held_out(4), "lang_pred", "score")


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC files (to a scratch directory by default) and read back the record metadata."""
    folder = folder or create_scratch_dir(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_warc(spark, folder, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a checksum of the fixed-pattern matches.

    Spans cover the full pattern match, so the span of an assignment starts at its keyword.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kinds = [pattern.kind for pattern in secrets.PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secrets.scan_secrets(documents, whole_matches=True).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate class and link count of each document."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions. The `base` columns cover only the family phrases."""
    family_indices = [TEMPLATES.index(phrase) for phrase in FAMILY_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_indices)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the matching benchmark items."""
    overlap = benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_list = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labels: str | None = None
) -> DataFrame:
    """Allow or block each page by the crawl rules, falling back to trees trained on `labels` or on weak labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    if labels:
        model = urls.train_url_model(spark.read.parquet(labels))
    else:
        model = urls.train_url_model(
            urls.label_urls(pages, CRAWL_RULES), suspect_words=urls.ABUSE_WORDS
        )
    return urls.filter_urls(pages, model, CRAWL_RULES).drop("url")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree, with a seventh of them held out of training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_text_model(documents.filter(~held_out(7)))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights of 5, 2 and 1, and return the number of words used from each document."""
    documents = read_table(spark, data_dir, "documents")
    return SourceMix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3,
    ).usage()


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus's longer words with spellings that are one edit away and at least twice as frequent."""
    occurrences = spelling.extract_words(
        read_table(spark, data_dir, "documents"), MIN_VARIANT_LENGTH
    )
    return spelling.group_variants(
        spelling.count_words(occurrences, MIN_VARIANT_LENGTH)
    )


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Merkle root of the corpus and an inclusion proof for each document."""
    return MerkleManifest(
        compute_leaf_digests(read_table(spark, data_dir, "documents"))
    ).proofs()
