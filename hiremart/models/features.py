"""Feature engineering: represent each posting as a set of tokens."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    regexp_extract_all,
)

from hiremart.functions.dates import timestamp_ntz_literal
from hiremart.functions.fields import ascii_lower
from hiremart.runtime.scratch import materialize


def build_skill_tokens(pairs: DataFrame) -> DataFrame:
    """Return ``job_id`` and its skill ids as ``tokens``, for the postings that have skills."""
    skill_ids = collect_list("skill_id").cast("array<string>")
    return pairs.groupBy("job_id").agg(skill_ids.alias("tokens"))


def with_tokens(
    postings: DataFrame, pairs: DataFrame, categorical_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``tokens``: skill ids, all long title words and ``name=value`` per categorical column.

    Words contain only letters, so the three token types cannot collide.
    """
    words = regexp_extract_all(ascii_lower("job_title_long"), lit(r"\p{L}+"), 0)
    category_tokens = [
        concat_ws("", lit(f"{name}="), col(name).cast("string"))
        for name in categorical_columns
    ]
    tokens = flatten(array_compact(array("tokens", words, array(*category_tokens))))
    return postings.join(build_skill_tokens(pairs), "job_id", "left").withColumn(
        "tokens", array_distinct(tokens)
    )


def split_by_date(
    tokenized: DataFrame,
    target_column: str,
    has_valid_target: Column,
    train_before: date,
) -> tuple[DataFrame, DataFrame]:
    """Split postings into a training set (valid target, before ``train_before``) and the rest."""
    is_training = (
        col("job_posted_date") < timestamp_ntz_literal(train_before)
    ) & has_valid_target
    examples = materialize(
        tokenized.select(
            "job_id",
            target_column,
            "tokens",
            is_training.eqNullSafe(True).alias("training"),
        )
    )
    return examples.filter("training"), examples.filter("NOT training")
