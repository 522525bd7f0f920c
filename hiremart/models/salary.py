"""Estimate annual salaries from role, title words, location, employment terms and skills."""

from __future__ import annotations

from datetime import date
from math import inf

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
)

from hiremart.models.features import split_by_date, with_tokens

CATEGORIES = (
    "job_title_short",
    "job_country",
    "job_schedule_type",
    "job_work_from_home",
    "job_no_degree_mention",
    "job_health_insurance",
)

# Feature hashing maps each token to a weight. This many weights per token keeps collisions rare.
WEIGHTS_PER_TOKEN = 32
MAX_WEIGHTS = 2**23

# Ridge penalty in units of postings. It shrinks rare token weights and weakens as the data grows.
RIDGE_POSTINGS = 2.0


def estimate_salaries(
    postings: DataFrame, pairs: DataFrame, train_before: date
) -> DataFrame:
    """Train on postings with a positive salary before ``train_before`` and estimate the rest.

    The model is a ridge regression on log salary, so each token has a multiplicative effect.
    NaN and infinite salaries are excluded from the fit. Estimates are clipped to the range of the
    training salaries, and are null if there is no training data.
    """
    salary = col("salary_year_avg")
    tokenized = with_tokens(postings, pairs, CATEGORIES)
    train_df, scoring_df = split_by_date(
        tokenized, "salary_year_avg", salary > 0, train_before
    )
    labelled_df = train_df.filter(salary < inf).withColumn("label", log(salary))
    label_stats = [agg_func("label") for agg_func in (count, stddev_pop, F.min, F.max)]
    train_count, label_stddev, min_label, max_label = labelled_df.agg(
        *label_stats
    ).first()
    estimate = lit(None).cast("double")
    if train_count:
        vocab_size = labelled_df.select(explode("tokens")).distinct().count()
        num_features = min(
            2 ** (WEIGHTS_PER_TOKEN * vocab_size).bit_length(), MAX_WEIGHTS
        )
        hashing_tf = HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        )
        # Spark divides the penalty by the labels' standard deviation.
        regression = LinearRegression(
            solver="l-bfgs",
            standardization=False,
            regParam=RIDGE_POSTINGS * label_stddev / train_count,
        )
        scoring_df = regression.fit(hashing_tf.transform(labelled_df)).transform(
            hashing_tf.transform(scoring_df)
        )
        estimate = exp(least(greatest("prediction", lit(min_label)), lit(max_label)))
    return scoring_df.select("job_id", salary, estimate.alias("estimated_salary"))
