"""Detect benchmark contamination in training documents using a phrase index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from hiremart.llm import phrase_index
from hiremart.runtime.scratch import scratch_path

WINDOW_WORDS = 10


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Index the documents in scratch space, then run ``find_contamination_in_index``."""
    index_df = phrase_index.write_index(
        documents_df, scratch_path(documents_df.sparkSession, "index")
    )
    return find_contamination_in_index(index_df, benchmark_df, window=window, slop=slop)


def find_contamination_in_index(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure the overlap between each indexed document and the benchmark items.

    An item (``item_id``, ``text``) matches wherever ``window`` of its consecutive words occur (or
    all its words, if it has fewer) with at most ``slop`` intervening words. Returns ``doc_id``,
    ``n_words``, ``n_hit`` (the number of words covered by any match), the sorted ``item_ids`` and
    ``contaminated``.

    The output has one row per document row, including duplicates and null ids. Null and empty texts
    have no words and never match. Items with a null id count toward ``n_hit`` but are omitted from
    ``item_ids``. Texts are never truncated. An empty benchmark flags no documents.
    """
    queries_df = benchmark_df.select(col("item_id").alias("query_id"), "text")
    matches_df = phrase_index.search(index_df, queries_df, window=window, slop=slop)
    doc_keys = ["segment", "row"]
    window_spec = Window.partitionBy(*doc_keys).orderBy("first_word", "last_word")
    prev_max_end = F.max("last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = col("last_word") - greatest(prev_max_end, col("first_word") - 1)
    hits_df = (
        matches_df.withColumn("new_words", greatest(n_new_words, lit(0)))
        .groupBy(*doc_keys)
        .agg(
            F.sum("new_words").alias("n_hit"), collect_set("query_id").alias("item_ids")
        )
    )
    return (
        phrase_index.list_indexed_documents(index_df)
        .join(hits_df, doc_keys, "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            sort_array(coalesce("item_ids", array())).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )
