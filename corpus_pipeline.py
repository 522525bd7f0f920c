"""Corpus pipeline: filter out toxic, duplicate and contaminated documents, then tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory that also
holds the ``labels`` and ``benchmark`` tables. Each stage processes the full output of the previous
one without truncating text. The three filters preserve their input columns, regardless of name.
Null text is treated as empty, other nulls pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, xxhash64

from hiremart.llm import toxicity
from hiremart.llm.byte_bpe import BytePairCodec
from hiremart.llm.decontamination import find_contamination
from hiremart.llm.near_duplicates import find_duplicate_groups
from hiremart.llm.queries import BYTE_RANKS, training_labels, get_vocabulary_path
from hiremart.llm.tables import BENCHMARK, DOCUMENTS
from hiremart.operators.sizing import repartition_small_scan
from hiremart.runtime.scratch import materialize
from hiremart.sources.datasets import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled ones. Empty texts are kept."""
    model = toxicity.train(docs, training_labels(spark, sf_dir))
    return repartition_small_scan(docs).filter(
        model.score(spark, "text") < toxicity.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% 5-word shingle similarity, keeping the lowest id.

    Blank texts and rows with a null id are never grouped and are kept. Rows that share a non-null
    id are deduplicated to one row.
    """
    retained_ids = materialize(
        find_duplicate_groups(repartition_small_scan(docs))
        .filter("kept")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    deduplicated = (
        rows.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(retained_ids, "doc_id", "left_semi")
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of any ``doc_id`` whose text shares a 10-word n-gram with a benchmark item."""
    report = find_contamination(
        repartition_small_scan(docs), read_table(spark, sf_dir, BENCHMARK)
    )
    contaminated_ids = materialize(
        report.filter("contaminated").select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and a round-trip flag."""
    codec = BytePairCodec(spark, get_vocabulary_path(BYTE_RANKS))
    encoded = repartition_small_scan(docs).select(
        "doc_id", "text", codec.round_trip("text").alias("coded")
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return encoded.select(
        "doc_id",
        col("coded.ids").alias("token_ids"),
        size("coded.ids").cast("bigint").alias("n_tokens"),
        (col("coded.decoded") == text_bytes).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
