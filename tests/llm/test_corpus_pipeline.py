from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from hiremart.runtime.scratch import materialize
from tests.builders import create_df_from_ddl
from tests.comparison import assert_rows
from tests.llm.corpus import documents, generate_words, read_table_rows


@pytest.fixture
def planted(spark, tmp_path) -> tuple[list[tuple], str]:
    """Return synthetic documents covering each filter, and the labels and benchmark directory."""
    rng = Random(1)

    def generate_text(length: int = 100) -> str:
        return " ".join(generate_words(rng, length))

    rows = [
        (n, f"{generate_text(20)} {'blockhead' * (n < 30)} {generate_text(20)}")
        for n in range(150)
    ]
    original = generate_text()
    benchmark_text = generate_text(25)
    rows += [
        (200, f"{generate_text(30_000)} blockhead"),
        (201, original),
        (202, original),
    ]
    rows += [
        (203, f"{original} more"),
        (204, f"{generate_text()} {benchmark_text.upper()}"),
        (205, generate_text(30_000)),
    ]
    rows += [(206, None), (207, ""), (None, generate_text()), (201, original)]
    labels = [(n, int(n < 30)) for n in range(150)]
    tables = {
        "labels": create_df_from_ddl(spark, "doc_id bigint, toxic int", labels),
        "benchmark": create_df_from_ddl(
            spark, "item_id bigint, text string", [(1, benchmark_text), (2, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return rows, str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, planted):
    rows, data_dir = planted
    docs = documents(spark, rows)
    columns = docs.columns
    after_toxicity = [row for row in rows if row[0] not in (*range(30), 200)]
    after_dedup = [row for row in after_toxicity[:-1] if row[0] not in (202, 203)]
    after_decontamination = [row for row in after_dedup if row[0] != 204]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, (after_toxicity, after_dedup, after_decontamination)
    ):
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == columns
        assert_rows(docs.select("doc_id", "text"), expected)
    encoded = corpus_pipeline.encode(spark, docs, data_dir)
    assert_rows(
        encoded.selectExpr("doc_id", "n_tokens > 0", "round_trips"),
        [(doc_id, bool(text), True) for doc_id, text in after_decontamination],
    )


def test_each_stage_handles_empty_input(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), planted[1]).collect() == []


def test_full_pipeline_keeps_most_documents_and_removes_duplicates(spark, sample_dir):
    texts = dict(read_table_rows(sample_dir, "documents", ["doc_id", "text"]))
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert len({texts[row.doc_id] for row in rows}) == len(rows) > 0.6 * len(texts)
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
