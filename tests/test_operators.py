"""Test the generic operators against plain Python results, using many partitions and skewed keys."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from math import inf, nan
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, spark_partition_id

from hiremart.operators import baskets, components, merge
from hiremart.operators.constraints import (
    ConstraintViolation,
    build_constraint_checks,
    enforce_constraints,
)
from hiremart.operators.joins import join_lookup
from hiremart.operators.ordering import (
    with_global_row_number,
    paginate,
    with_previous_non_null,
)
from hiremart.operators.quantiles import exact_quantiles
from hiremart.tables import PAIRS, SKILLS, SNAPSHOT
from tests.builders import create_df, create_df_from_ddl
from tests.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_quantiles_match_numpy(spark):
    rng = Random(1)
    groups = {
        "spread": [rng.lognormvariate(0, 9) * rng.choice([-1, 1]) for _ in range(2001)],
        "one band": [1e5 + rng.random() for _ in range(500)],
        "ties": [rng.choice([-0.0, 0.0, 1.0, 2.0]) for _ in range(300)],
        "two": [1.0, 1e9],
        None: [7.0],
    }
    probabilities = {"low": 0.0, "p37": 0.37, "middle": 0.5, "high": 1.0}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df_from_ddl(
        spark, "key string, amount double", [*rows, ("only null", None)]
    )
    expected = [
        (
            key,
            len(group),
            fmean(group),
            *np.quantile(group, [*probabilities.values()]).tolist(),
        )
        for key, group in groups.items()
    ]
    assert_rows(exact_quantiles(df, ["key"], "amount", probabilities), expected)


def test_quantiles_sort_infinities_and_nan_at_extremes(spark):
    rows = [(1, value) for value in (nan, inf, -inf, -inf, 5.0)]
    df = create_df_from_ddl(spark, "key int, amount double", rows)
    result = exact_quantiles(
        df, ["key"], "amount", {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    assert result.select("p25", "p50", "p75").collect() == [(-inf, 5.0, inf)]


@pytest.mark.parametrize(
    ("how", "match_nulls"), [("left", False), ("left", True), ("inner", False)]
)
def test_salted_lookup_matches_unsalted_join(spark, how, match_nulls):
    rows = [(n, [1, None, n % 1500][n % 3]) for n in range(6000)]
    names = {key: f"name {key}" for key in [None, *range(1, 1500, 2)]}
    joined_df = join_lookup(
        create_df_from_ddl(spark, "id bigint, key bigint", rows),
        create_df_from_ddl(spark, "key bigint, name string", list(names.items())),
        ["key"],
        spread_by="id",
        how=how,
        match_nulls=match_nulls,
    )
    if not match_nulls:
        del names[None]
    assert_rows(
        joined_df,
        [(n, k, names.get(k)) for n, k in rows if how == "left" or k in names],
    )


@pytest.mark.parametrize("hot_key", ["1", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(spark, hot_key):
    skewed_df = spark.range(40_000).selectExpr(
        "id", f"if(id < 20000, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(40_000).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], spread_by="id")
    partition_sizes = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 10_000


def test_rows_are_numbered_across_partitions(spark):
    rows = [(n, ["hot", "hot", None, "cold"][n % 4]) for n in range(3000)]
    order_by = [desc_nulls_last("key"), "id"]
    numbered_df = with_global_row_number(
        create_df_from_ddl(spark, "id bigint, key string", rows), order_by, "position"
    )
    sorted_rows = sorted(
        rows, key=lambda row: (["hot", "cold", None].index(row[1]), row[0])
    )
    assert numbered_df.rdd.getNumPartitions() > 4
    assert numbered_df.collect() == [
        (*row, position) for position, row in enumerate(sorted_rows, 1)
    ]


def test_pagination_has_no_overlaps_or_gaps(spark):
    df = spark.range(25, numPartitions=4)
    pages = [
        paginate(df, [desc("id")], 10, offset).collect() for offset in (0, 10, 20, 30)
    ]
    assert [row for page in pages for row in page] == [
        (24 - n, n + 1) for n in range(25)
    ]


def test_previous_non_null_propagates_across_all_null_partitions(spark):
    rows = [
        (n, ["hot", "hot", None][n % 3], n if n % 997 == 5 else None)
        for n in range(3000)
    ]
    expected, last_non_null = [], {}
    for n, key, value in rows:
        expected.append((n, key, value, last_non_null.get(key)))
        if value is not None:
            last_non_null[key] = value
    df = create_df_from_ddl(spark, "id bigint, key string, value bigint", rows)
    assert_rows(
        with_previous_non_null(df, ["key"], ["id"], col("value"), "before"), expected
    )


def test_change_set_syncs_target_with_source(spark):
    ddl = "id bigint, a string, b double"
    unchanged_rows = [(2, "x", nan), (4, None, None)]
    target_df = create_df_from_ddl(
        spark, ddl, [*unchanged_rows, (1, None, None), (3, "x", None)]
    )
    source_rows = [*unchanged_rows, (3, "x", 0.0), (5, None, None)]
    changes = merge.compute_change_set(
        target_df, create_df_from_ddl(spark, ddl, source_rows), ["id"]
    )
    assert_rows(
        changes,
        [("DELETE", 1, None, None), ("UPDATE", 3, "x", 0.0), ("INSERT", 5, None, None)],
    )
    assert_rows(merge.apply_change_set(target_df, changes, ["id"]), source_rows)


def test_violations_are_counted_per_constraint(spark):
    tables = {
        SKILLS: create_df(spark, SKILLS, [{"skill_id": 1}]),
        PAIRS: create_df(spark, PAIRS, [(1, 1), (1, 1), (2, None), (3, 9), (4, 9)]),
        SNAPSHOT: create_df(spark, SNAPSHOT, [{"job_id": 1}]),
    }
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints(build_constraint_checks(tables))
    assert exc_info.value.counts == {
        "primary key of bridge_job_skills": 2,
        "foreign key from bridge_job_skills to dim_skills": 1,
        f"required columns of {SNAPSHOT.name}": 1,
    }


def test_connected_components_of_long_chain_hub_and_isolated_nodes(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 200})
    monkeypatch.setattr(components, "BATCHES_PER_BLOCK", 1)
    chain = Random(2).sample(range(-500, 500), 1000)
    spokes = range(1000, 2000)
    edges = [*zip(chain, chain[1:]), *((1500, node) for node in spokes), (3000, 3000)]
    groups = [chain, spokes, [3000], [2**62]]
    components_df = components.connected_components(
        create_df_from_ddl(
            spark, "id bigint", [(node,) for group in groups for node in group]
        ),
        create_df_from_ddl(spark, "a bigint, b bigint", edges),
    )
    assert_rows(
        components_df,
        [(node, min(group), len(group)) for group in groups for node in group],
    )


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(baskets, "BASKETS_PER_SHARD", 70)
    monkeypatch.setattr(baskets, "ITEMS_PER_TILE", 6)
    monkeypatch.setattr(baskets, "CANDIDATES_PER_CHUNK", 300)


@pytest.mark.usefixtures("small_blocks")
def test_basket_counts_match_brute_force_across_shards_tiles_and_chunks(spark):
    rng = Random(3)
    basket_items = [
        sorted({int(rng.expovariate(0.15)) - 2 for _ in range(rng.randint(1, 8))})
        for _ in range(300)
    ] + [list(range(100, 109))] * 6
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    counts = Counter(
        s for items in basket_items for n in range(1, 5) for s in combinations(items, n)
    )
    miner = baskets.Baskets(
        create_df_from_ddl(spark, "b bigint, i bigint", rows), basket="b", item="i"
    )
    assert_rows(
        miner.co_occurrences(2),
        [
            (*s, n, counts[s[:1]], counts[s[1:]])
            for s, n in counts.items()
            if len(s) == 2 and n > 1
        ],
    )
    assert_rows(
        miner.frequent_sets(6, max_size=4),
        [(s, n) for s, n in counts.items() if len(s) > 1 and n >= 6],
    )
