"""Queries that run each training-data operator on a full dataset with production parameters.

Vocabulary files are loaded from ``tokenizer_dir`` if given, otherwise from the directory in the
``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from hiremart.llm import pivot_search, token_store, toxicity
from hiremart.llm.byte_bpe import BytePairCodec
from hiremart.llm.decontamination import find_contamination
from hiremart.llm.licenses import scan_licenses
from hiremart.llm.main_text import main_text
from hiremart.llm.minhash import MinHashConfig
from hiremart.llm.near_duplicates import find_duplicate_groups
from hiremart.llm.sharding import shuffle_into_shards
from hiremart.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from hiremart.operators.sizing import repartition_small_scan
from hiremart.runtime.scratch import scratch_path
from hiremart.sources.datasets import read_table

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Return a predicate selecting the 25% of documents held out for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LABELS).filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the training split and score every document."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    model = toxicity.train(documents, training_labels(spark, data_dir))
    scored = repartition_small_scan(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(spark, "text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight shards balanced by row count and return their assignments."""
    sharded = shuffle_into_shards(read_table(spark, data_dir, DOCUMENTS), shards=8)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to a token store and read back each document's location and checksum."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(
        read_table(spark, data_dir, DOCUMENTS),
        path,
        get_vocabulary_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=2,
        word_by_word=True,
    )
    return token_store.read_tokens(spark, path, with_ids=False)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every twentieth quantized embedding."""
    vectors = read_table(spark, data_dir, EMBEDDINGS).select(
        "vec_id", pivot_search.quantize("embedding", 64).alias("vector")
    )
    pivot_table = pivot_search.build_pivot_table(
        vectors, pivot_search.choose_pivots(vectors)
    )
    return pivot_search.search_top_k(
        pivot_table.filter(col("vec_id") % 20 == 0), pivot_table, k=20
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = repartition_small_scan(read_table(spark, data_dir, PAGES))
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""
    codec = BytePairCodec(spark, get_vocabulary_path(BYTE_RANKS, tokenizer_dir))
    documents = repartition_small_scan(read_table(spark, data_dir, DOCUMENTS))
    token_ids_str = array_join(col("coded.ids").cast("array<string>"), " ")
    return documents.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram match with a benchmark item."""
    documents = repartition_small_scan(read_table(spark, data_dir, DOCUMENTS))
    item_ids_str = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, read_table(spark, data_dir, BENCHMARK)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_str, 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document by its license mentions (the base labels) and license notices.

    ``score`` is the highest notice containment, or 0 if the document has no notices.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose word bigrams have Jaccard similarity of at least 80%."""
    documents = repartition_small_scan(read_table(spark, data_dir, DOCUMENTS))
    return find_duplicate_groups(documents, MinHashConfig(shingle_words=2, percent=80))
