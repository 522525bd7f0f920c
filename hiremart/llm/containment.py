"""Exact set-similarity join that matches blocks to templates by token containment.

Tokens are ordered by ascending frequency across all blocks. Three filters then prune candidate
pairs without false negatives (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
Duplicate Detection", 2008). Given a minimum overlap of ``needed`` tokens:

- prefix: a matching pair shares one of the first ``size - needed + 1`` tokens of each set;
- length: a block must have at least ``needed`` tokens;
- position: both sets must have at least ``needed`` tokens from the first shared token onward.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Callable, Collection, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    col,
    crc32,
    explode,
    from_json,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
)

from hiremart.runtime.session import create_literal_df

# Limit the total size of the templates because they are broadcast.
MAX_TEMPLATE_TOKENS = 1_000_000


def containment_join(
    blocks_df: DataFrame, templates: Sequence[Collection[str]], threshold: float
) -> DataFrame:
    """Join each block to every template whose containment in it is at least ``threshold``.

    Containment is the fraction of a template's tokens that appear in the block.
    ``blocks_df`` must have a ``tokens`` array and a ``block`` id column, and is scanned twice.
    Returns ``block``, ``template`` (an index into ``templates``), ``overlap`` and ``containment``.
    Duplicate tokens count once. Null tokens, null or empty blocks and empty templates never match.
    Only token counts are shuffled, after partial aggregation, so no token is a hot key.
    """
    token_sets = [set(tokens) for tokens in templates]
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    if sum(map(len, token_sets)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"Join at most {MAX_TEMPLATE_TOKENS} template tokens at a time."
        )
    token_to_rank = _rank_tokens_by_frequency(blocks_df, set().union(*token_sets))
    template_rows = [
        {
            "template": index,
            "template_ranks": sorted(map(token_to_rank.get, tokens)),
            "needed": math.ceil(Fraction(str(threshold)) * len(tokens)),
        }
        for index, tokens in enumerate(token_sets)
        if tokens
    ]
    schema = "template int, template_ranks array<int>, needed int"
    templates_df = create_literal_df(blocks_df.sparkSession, template_rows, schema)
    template_prefixes_df = templates_df.select(
        "template",
        "needed",
        explode(_prefix("template_ranks", col("needed"))).alias("rank"),
    )

    min_overlap = min((template["needed"] for template in template_rows), default=1)
    ranks = array_distinct(
        array_compact(transform("tokens", _build_token_lookup(token_to_rank)))
    )
    block_prefixes_df = (
        blocks_df.filter(size("tokens") >= min_overlap)
        .select("block", sort_array(ranks).alias("ranks"))
        .select(
            "*",
            posexplode(_prefix("ranks", lit(min_overlap))).alias("position", "rank"),
        )
    )
    length_filter = size("ranks") >= col("needed")
    position_filter = size("ranks") - col("position") >= col("needed")
    return (
        block_prefixes_df.join(broadcast(template_prefixes_df), "rank")
        .filter(length_filter & position_filter)
        .join(broadcast(templates_df.drop("needed")), "template")
        .withColumn("shared", array_intersect("template_ranks", "ranks"))
        # A pair appears once per shared prefix token; deduplicate by keeping only the rarest.
        .filter(
            (size("shared") >= col("needed")) & (array_min("shared") == col("rank"))
        )
        .select(
            "block",
            "template",
            size("shared").alias("overlap"),
            (size("shared") / size("template_ranks")).alias("containment"),
        )
    )


def _rank_tokens_by_frequency(
    blocks_df: DataFrame, vocabulary: set[str]
) -> dict[str, int]:
    """Rank template tokens by ascending frequency across all blocks; other tokens cannot match."""
    tokens_df = blocks_df.select(explode("tokens").alias("token"))
    counts_df = (
        tokens_df.filter(col("token").isin(sorted(vocabulary))).groupBy("token").count()
    )
    counts = dict(counts_df.collect())
    sorted_tokens = sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))
    return {token: rank for rank, token in enumerate(sorted_tokens)}


def _prefix(ranks_col: str, min_overlap: Column) -> Column:
    return F.slice(ranks_col, 1, greatest(size(ranks_col) - min_overlap + 1, lit(0)))


def _build_token_lookup(token_to_rank: dict[str, int]) -> Callable[[Column], Column]:
    """Build a constant-time lookup from hash buckets, since Spark map lookups are linear scans."""
    buckets: list[dict[str, int]] = [{} for _ in range(len(token_to_rank) + 1)]
    for token, rank in token_to_rank.items():
        buckets[zlib.crc32(token.encode()) % len(buckets)][token] = rank
    table = from_json(lit(json.dumps(buckets)), "array<map<string, int>>")
    return lambda token: table[
        (crc32(token.cast("binary")) % len(buckets)).cast("int")
    ][token]
