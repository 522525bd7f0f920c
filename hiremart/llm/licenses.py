"""Detect license mentions and license notices in documents."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hiremart.functions.fields import ascii_lower
from hiremart.llm.containment import containment_join
from hiremart.runtime.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at an empty line or with a line that ends a sentence, so wrapped lines stay together.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"


class Notice(NamedTuple):
    """A license notice template.

    Templates in a ``family`` have similar wording, so only a block's best match is reported.
    """

    label: str
    family: str
    text: str


# Maps each license name to its label.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_GRANT = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation"
)
_GNU_NAMES = {"gpl": "General", "lgpl": "Lesser General", "agpl": "Affero General"}
_CREATIVE_COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_OTHER_NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation under one or more contributor license "
        "agreements",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "cc0": ["has waived all copyright and related or neighboring rights to this work"],
    "all-rights-reserved": ["All rights reserved"],
}

# Standard notice templates for common licenses.
NOTICES = (
    *(
        Notice(label, "gnu", template.format(name))
        for label, name in _GNU_NAMES.items()
        for template in (_GNU_GRANT, "licensed under the GNU {} Public License")
    ),
    *(
        Notice(label, "creative commons", template)
        for label, name in _CREATIVE_COMMONS_NAMES.items()
        for template in (
            f"licensed under {label}",
            f"under Creative Commons {name} License",
        )
    ),
    *(
        Notice(label, label, text)
        for label, texts in _OTHER_NOTICES.items()
        for text in texts
    ),
)


def scan_licenses(
    documents: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find license mentions and notices in each ``text``, ignoring ASCII case.

    Returns ``doc_id``, ``n_words`` and two arrays sorted by position. ``mentions`` holds the
    zero-based ``word`` index and ``label`` of every phrase match for ``names``. ``notices`` holds
    the zero-based ``block`` index, ``label`` and ``containment`` of every block that contains at
    least a ``threshold`` fraction of a notice's distinct words. The best match in each family is
    selected by containment, then word overlap, then label, all descending.

    Returns one row per input row, including duplicates and null ids. Null text is treated as
    empty, and long text is not truncated. Other columns are ignored. Empty input gives an empty
    result.
    """
    templates = [extract_words(notice.text) for notice in notices]
    vocabulary = sorted({word for template in templates for word in template})
    lower_text = ascii_lower(coalesce("text", lit("")))
    blocks = transform(
        split(lower_text, BLOCK_END_PATTERN),
        lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0),
    )

    def filter_to_vocabulary(block: Column) -> Column:
        return array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    # Materialize so the text is read only once; the join needs just a small fraction of it.
    scanned = materialize(
        documents.select("doc_id", blocks.alias("blocks"))
        .withColumn("words", flatten("blocks"))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            _find_mentions(col("words"), names).alias("mentions"),
            transform("blocks", filter_to_vocabulary).alias("blocks"),
        )
    )
    block_tokens = scanned.select("row", posexplode("blocks").alias("number", "tokens"))
    block_tokens = block_tokens.select(struct("row", "number").alias("block"), "tokens")

    def get_notice_field(field: str) -> Column:
        values = lit([getattr(notice, field) for notice in notices]).cast(
            "array<string>"
        )
        return values[col("template")].alias(field)

    notice_match = struct(
        col("block.number").alias("block"), "best.label", "best.containment"
    )
    document_notices = (
        containment_join(block_tokens, templates, threshold)
        .groupBy("block", get_notice_field("family"))
        .agg(
            F.max(struct("containment", "overlap", get_notice_field("label"))).alias(
                "best"
            )
        )
        .groupBy("block.row")
        .agg(sort_array(collect_list(notice_match)).alias("notices"))
    )
    return scanned.join(document_notices, "row", "left").select(
        "doc_id", "n_words", "mentions", coalesce("notices", array()).alias("notices")
    )


def extract_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _find_mentions(words: Column, names: Mapping[str, str]) -> Column:
    def find_phrase(phrase: list[str], label: str) -> Column:
        def is_phrase_start(pos: Column) -> Column:
            ngram = F.slice(words, pos + 1, len(phrase))
            return (words[pos] == phrase[0]) & (ngram == lit(phrase))

        def build_mention(pos: Column) -> Column:
            return struct(pos.cast("bigint").alias("word"), lit(label).alias("label"))

        starts = F.filter(sequence(lit(0), size(words) - 1), is_phrase_start)
        return when(array_contains(words, phrase[0]), transform(starts, build_mention))

    empty = array().cast("array<struct<word: bigint, label: string>>")
    mentions = [
        coalesce(find_phrase(extract_words(name), label), empty)
        for name, label in names.items()
    ]
    return sort_array(concat(empty, *mentions))
