"""Predict the short title of a posting from its advertised title and its skills."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    log,
    max_by,
    sort_array,
    struct,
    when,
)

from hiremart.models.features import split_by_date, with_tokens
from hiremart.operators.joins import join_lookup
from hiremart.operators.ordering import with_global_row_number
from hiremart.operators.sizing import task_count
from hiremart.runtime.scratch import materialize

# Titles are scored in blocks, with one column per title.
TITLES_PER_BLOCK = 32
POSTINGS_PER_TASK = 100_000


def predict_titles(
    postings: DataFrame, pairs: DataFrame, train_before: date
) -> DataFrame:
    """Train on postings with a title before ``train_before`` and predict titles for the rest.

    The model is multinomial naive Bayes. Its counts stay in DataFrames joined to the postings, so
    it covers every title and every token. Predictions are null if there is no training data.
    """
    title = col("job_title_short")
    tokenized = with_tokens(postings, pairs)
    train_df, scoring_df = split_by_date(
        tokenized, "job_title_short", title.isNotNull(), train_before
    )
    token_counts = materialize(
        _explode_tokens(train_df).groupBy(title.alias("title"), "token").count()
    )

    # With Laplace smoothing, an unseen title-token pair only incurs the log normalizer (``cost``).
    is_feature = col("token") != ""
    count = col("count")
    vocab_size = token_counts.agg(count_distinct("token")).scalar()
    normalizers = token_counts.groupBy("title").agg(
        F.sum(count * is_feature.cast("int")).alias("total")
    )
    normalizers = normalizers.select(
        "title", _fixed_point_log(col("total") + vocab_size).alias("cost")
    )

    repartitioned = scoring_df.repartition(
        task_count(scoring_df, POSTINGS_PER_TASK), "job_id"
    )
    predictions = _predict_top_titles(
        _explode_tokens(repartitioned).select("job_id", "token"),
        token_counts,
        normalizers,
    )
    return scoring_df.join(predictions, "job_id", "left").select(
        "job_id", title, "predicted_title"
    )


def _predict_top_titles(
    tokens: DataFrame, token_counts: DataFrame, normalizers: DataFrame
) -> DataFrame:
    """Return each posting's top title, aggregating scores in one row per posting and title block."""
    titles = materialize(
        with_global_row_number(materialize(normalizers), ["title"], "place").selectExpr(
            "title",
            "cost",
            f"(place - 1) DIV {TITLES_PER_BLOCK} AS block",
            f"(place - 1) % {TITLES_PER_BLOCK} AS slot",
        )
    )
    slots = range(min(TITLES_PER_BLOCK, titles.count() or 1))
    log_counts = [
        F.max(when(col("slot") == n, _fixed_point_log(col("count") + 1))) for n in slots
    ]

    # Count each in-vocabulary token only once, even if it occurs in several blocks.
    is_first_block = col("block") == F.min("block").over(Window.partitionBy("token"))
    model = materialize(
        join_lookup(token_counts, titles, ["title"], spread_by="token")
        .groupBy("token", "block")
        .agg(array(*log_counts).alias("gains"))
        .withColumn("is_known", is_first_block & (col("token") != ""))
        .groupBy("token")
        .agg(collect_list(struct("block", "is_known", "gains")).alias("blocks"))
    )
    log_count_sums = [F.sum(col("gains")[n]).alias(f"gain_{n}") for n in slots]
    block_totals = (
        join_lookup(tokens, model, ["token"], spread_by="job_id", how="inner")
        .select("job_id", inline("blocks"))
        .groupBy("job_id", "block")
        .agg(count_if("is_known").alias("known"), *log_count_sums)
        .withColumn("known", F.sum("known").over(Window.partitionBy("job_id")))
    )
    sorted_titles = sort_array(collect_list(struct("slot", "cost", "title")))
    title_blocks = materialize(
        titles.groupBy("block").agg(
            sorted_titles.cost.alias("costs"), sorted_titles.title.alias("titles")
        )
    )
    # Break ties by choosing the title that sorts last.
    log_likelihoods = [
        col(f"gain_{n}") - col("known") * get("costs", n) for n in slots[::-1]
    ]
    best_slot = len(slots) - array_position("likelihoods", col("best")).cast("int")
    return (
        join_lookup(block_totals, title_blocks, ["block"], spread_by="job_id")
        .withColumn("likelihoods", array(*log_likelihoods))
        .withColumn("best", array_max("likelihoods"))
        .withColumn("title", get("titles", best_slot))
        .groupBy("job_id")
        .agg(max_by("title", struct("best", "title")).alias("predicted_title"))
    )


def _explode_tokens(tokenized: DataFrame) -> DataFrame:
    """Explode ``tokens``, adding an empty token per posting whose counts give the class priors."""
    return tokenized.withColumn("token", explode(array_append("tokens", "")))


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log as an integer scaled by 1e9, so that sums are order-independent."""
    return (log(value) * 1e9).cast("bigint")
