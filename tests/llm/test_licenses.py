from __future__ import annotations

from fractions import Fraction
from random import Random

import pytest

from hiremart.llm import queries
from hiremart.llm.containment import containment_join
from hiremart.llm.licenses import LICENSE_NAMES, scan_licenses, extract_words
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, read_table_rows


def find_license_mentions(text: str | None) -> list[tuple[int, str]]:
    words = extract_words(text or "")
    return [
        (position, label)
        for position in range(len(words))
        for name, label in LICENSE_NAMES.items()
        if words[position : position + len(name.split())] == name.split()
    ]


def test_document_licenses_finds_all_mentions_and_notices(spark, larger_dir):
    result = {
        row.doc_id: row
        for row in queries.document_licenses(spark, larger_dir).collect()
    }
    texts = dict(read_table_rows(larger_dir, "documents", ["doc_id", "text"]))
    assert result.keys() == texts.keys()
    notices = {
        "cc-by-nc": "Licensed under CC BY-NC",
        "all-rights-reserved": "All rights reserved",
    }
    for doc_id, text in texts.items():
        mentions, row = dict(find_license_mentions(text)), result[doc_id]
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        mention_labels = sorted(set(mentions.values()))
        assert row[1:6] == (
            len(extract_words(text)),
            len(mentions),
            *position_bounds,
            ",".join(mention_labels),
        )
        notice_labels = {label for label, notice in notices.items() if notice in text}
        assert notice_labels | set(mention_labels) <= set(row.labels.split(","))
        assert row.score == 1 if notice_labels else 0 <= row.score <= 1
        assert not row.labels or {"license", "cc", "reserved"} & set(
            extract_words(text)
        )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = Random(1)
    templates = [
        generate_words(rng, rng.randint(4, 20), vocabulary=25) for _ in range(25)
    ] + [[]]
    blocks = [generate_words(rng, rng.randrange(60), vocabulary=30) for _ in range(200)]
    rows = list(enumerate([*blocks, blocks[0], None, [None, *templates[0]]]))
    expected = [
        (block_id, index, overlap, overlap / len(set(template)))
        for block_id, tokens in rows
        for index, template in enumerate(templates)
        if (overlap := len(set(template) & set(tokens or ())))
        and overlap >= Fraction(str(threshold)) * len(set(template))
    ]
    blocks_df = spark.createDataFrame(rows, "block int, tokens array<string>")
    assert_rows(containment_join(blocks_df, templates, threshold), expected)


def test_scan_licenses_handles_wrapped_reworded_and_lookalike_notices(spark):
    lgpl_notice = (
        "# This library is free software; you may redistribute it and/or\n"
        "# modify it under the terms of the GNU Lesser General Public\n"
        "# License as published by the Free Software Foundation."
    )
    dual_notice = "Licensed under CC BY-NC-SA 4.0\n\nreleased under the MIT license"
    cases = [
        (f"Intro.\r\n{lgpl_notice}", [(1, "lgpl")]),
        (lgpl_notice.replace("Lesser ", ""), [(0, "gpl")]),
        (dual_notice, [(0, "cc-by-nc-sa"), (1, "mit")]),
        ("All is well.\nRights matter.\nSeats are reserved.", []),
    ]
    result_df = scan_licenses(
        documents(spark, enumerate(text for text, _ in cases))
    ).orderBy("doc_id")
    assert [[notice[:2] for notice in row.notices] for row in result_df.collect()] == [
        notices for _, notices in cases
    ]


def test_scan_licenses_handles_edge_cases(spark):
    long_text = " ".join([*generate_words(Random(1), 100_000), "MIT\nLicense"])
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "cc cc by CC.\nBY cc",
        "mİt license, gnu general public",
    ]
    rows = [*enumerate(texts), (None, "Apache License"), (None, "Apache License")]
    assert_rows(
        scan_licenses(documents(spark, rows)),
        [
            (doc_id, len(extract_words(text or "")), find_license_mentions(text), [])
            for doc_id, text in rows
        ],
    )
    assert scan_licenses(documents(spark, [])).collect() == []
    assert_rows(
        scan_licenses(documents(spark, [(1, "cc by")]), [], {}), [(1, 2, [], [])]
    )
