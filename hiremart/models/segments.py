"""Cluster postings by their skills to find job segments that span titles."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size

from hiremart.models.features import build_skill_tokens
from hiremart.operators.sizing import task_count
from hiremart.runtime.scratch import materialize

# Fitting caches each posting as deserialized objects, many times larger than its Parquet row.
POSTINGS_PER_TASK = 250_000


def segment_postings(
    pairs: DataFrame, segments: int = 12, max_iterations: int = 12, seed: int = 1
) -> DataFrame:
    """Cluster postings that have skills using k-means; identical skill sets share a ``segment``."""
    tokenized = materialize(build_skill_tokens(pairs))
    if tokenized.isEmpty():
        clustered = tokenized.withColumn("segment", lit(0))
    else:
        vocab_size = pairs.select("skill_id").distinct().count()
        vectorizer = CountVectorizer(
            inputCol="tokens", outputCol="features", vocabSize=vocab_size, binary=True
        )
        k_means = KMeans(
            k=segments, maxIter=max_iterations, seed=seed, predictionCol="segment"
        )
        model = Pipeline(stages=[vectorizer, k_means]).fit(
            _repartition_for_fit(tokenized)
        )
        clustered = model.transform(tokenized)
    skill_count = size("tokens").cast("bigint").alias("skill_count")
    return clustered.select("job_id", skill_count, "segment")


def _repartition_for_fit(tokenized: DataFrame) -> DataFrame:
    """Repartition large inputs by row count and sort them so that a seeded fit is reproducible."""
    if tokenized.count() <= POSTINGS_PER_TASK * tokenized.rdd.getNumPartitions():
        return tokenized
    num_partitions = task_count(tokenized, POSTINGS_PER_TASK)
    return tokenized.repartition(num_partitions, "job_id").sortWithinPartitions(
        "job_id"
    )
