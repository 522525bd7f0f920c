"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df_from_ddl

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row rank score shard slot node anchor label block digest signature text_ids tokens words "
    "segment term start ids draw place origin cell copy coded kept toxic size entry at pattern"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "It's  WE'LL\r\n\r\n they'd   x \n y\u00a0z \u2003 \x1c\x85 ",
    "ÀÉ İ \N{KELVIN SIGN} e\u0301 \u0301 J\u030c ΟΔΟΣ 日本語 👩\u200d👩\u200d👧 \0 \ufeff",
    "<|endoftext|> 12345 3.14 a_b-c",
    "=" * 3001,
]


def generate_words(rng: Random, length: int, vocabulary: int = 2000) -> list[str]:
    """Generate random synthetic words. Each word ID always maps to the same word."""
    syllables = ["ba", "ke", "li", "mo", "nu", "pra", "se", "ti", "vo", "zu"]
    word_ids = rng.choices(range(vocabulary), k=length)
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to catch column name collisions."""
    return add_clashing_columns(
        create_df_from_ddl(spark, "doc_id bigint, text string", list(rows))
    )


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys([*CLASHING_NAMES, "a.b"], lit("extra")))


def read_table_rows(data_dir: str, table: str, columns: Sequence[str]) -> list[tuple]:
    values = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values()))
