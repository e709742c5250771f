"""Detect license notices with an exact set-similarity join between text blocks and templates.

Tokens are word bigrams, so a sentence that only contains scattered words from a notice does not match.
A block matches a template if it contains a given fraction of the template's tokens. The join follows
Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
Tokens are ordered by the number of blocks in the corpus that contain them, rarest first. Then:

- the prefix filter joins only on each side's rarest tokens, at least one of which a match must share;
- the length filter drops blocks with too few tokens;
- the positional filter drops pairs with too few tokens remaining after the shared one.

Remaining candidates are verified by exact overlap, so every matching block is found. Document text is read
once and never shuffled.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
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

from millrace.frames import create_literal_df
from millrace.functions.names import as_column
from millrace.storage.scratch import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split blocks at blank lines and at line breaks that end a sentence, so wrapped sentences stay intact.
BLOCK_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"

# Phrases that are labelled wherever their words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Sentences from standard public license notices, plus common short forms. Templates that differ only by
# license name are kept under ten bigrams, so the default threshold requires every bigram to match.
TEMPLATES = {
    "agpl": ("GNU Affero General Public License", "SPDX-License-Identifier: AGPL"),
    "apache-2.0": (
        "under the Apache License, Version 2.0",
        "under the Apache 2.0 License",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        *(
            f"under {name} License"
            for name in (
                "the BSD",
                "the BSD 2-Clause",
                "the BSD 3-Clause",
                "a BSD-style",
            )
        ),
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
        "the following disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    "cc-by": (
        "Creative Commons Attribution License",
        *(
            f"{name} {version}"
            for name in ("CC BY", "Creative Commons Attribution")
            for version in _CC_VERSIONS
        ),
    ),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "gfdl": ("under the terms of the GNU Free Documentation License",),
    "gpl": (
        "under the GNU General Public License",
        "under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL",
    ),
    "isc": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "lgpl": ("GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"),
    "mit": (
        "under the MIT License",
        "under the terms of the MIT License",
        "SPDX-License-Identifier: MIT",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "CC0 1.0 Universal",
    ),
    "reserved": ("All rights reserved",),
}


def scan_licenses(
    docs_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, and the license mentions and notices found in its text.

    ``notices`` lists the zero-based ``block`` index, ``label`` and ``containment`` of each match against
    ``templates``, which is keyed by label. ``mentions`` lists the zero-based starting ``word`` index and
    ``label`` of each occurrence of the lowercase ``phrases``. Matching is case-insensitive.

    Null text is treated as empty, giving zero words and empty lists. Very long text is scanned in full. Tied
    templates are all reported. Rows are scanned independently, even with null or duplicate ids. Other
    columns are ignored regardless of their names, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    templates_df = _build_template_sets(docs_df.sparkSession, templates, threshold)
    template_rows = templates_df.collect()
    if not all(template.tokens for template in template_rows):
        raise ValueError("A template must have at least two words")
    vocabulary = sorted(
        {token for template in template_rows for token in template.tokens}
    )
    min_overlap = min((template.needed for template in template_rows), default=1)

    lowercase_text = lower(coalesce(as_column(text_col), lit("")))
    tokenized_df = docs_df.select(
        as_column(id_col).alias("id"),
        transform(split(lowercase_text, BLOCK_END), _tokenize).alias("blocks"),
    )
    block_bigrams = transform("blocks", lambda block: _known_bigrams(block, vocabulary))
    scanned_df = materialize(
        tokenized_df.withColumn("words", flatten("blocks")).select(
            monotonically_increasing_id().alias("row"),
            "id",
            size("words").cast("bigint").alias("n_words"),
            _find_mentions(col("words"), phrases).alias("mentions"),
            block_bigrams.alias("blocks"),
        )
    )
    blocks_df = scanned_df.select("row", posexplode("blocks").alias("block", "tokens"))
    notice = struct("block", "label", "containment")
    matches_df = _similarity_join(blocks_df, templates_df, vocabulary, min_overlap)
    notices_df = matches_df.groupBy("row").agg(
        sort_array(collect_set(notice)).alias("notices")
    )
    return scanned_df.join(notices_df, "row", "left").select(
        col("id").alias(id_col),
        "n_words",
        "mentions",
        coalesce("notices", array()).alias("notices"),
    )


def _similarity_join(
    blocks_df: DataFrame,
    templates_df: DataFrame,
    vocabulary: Sequence[str],
    min_overlap: int,
) -> DataFrame:
    """Return matching block-template pairs, with one row per token shared by their prefixes."""
    # Safe to collect: there is at most one row per template token.
    token_counts = dict(
        blocks_df.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    rarest_first = sorted(vocabulary, key=lambda token: token_counts.get(token, 0))
    # Put the most frequent tokens first so that the linear search exits early.
    token_lookup = lit(rarest_first[::-1]).cast("array<string>")
    ranks = sort_array(
        transform(
            "tokens",
            lambda token: len(vocabulary) - array_position(token_lookup, token),
        )
    )

    def explode_prefixes(
        sets_df: DataFrame, ranks_col: str, required_overlap: Column
    ) -> DataFrame:
        prefix = F.slice(ranks_col, 1, size(ranks_col) - required_overlap + 1)
        ranked_df = sets_df.withColumn(ranks_col, ranks).drop("tokens")
        return ranked_df.select(
            "*", posexplode(prefix).alias(f"{ranks_col}_place", "rank")
        )

    block_prefixes_df = explode_prefixes(
        blocks_df.filter(size("tokens") >= min_overlap), "present", lit(min_overlap)
    )
    # Safe to broadcast: the templates are passed as an argument and do not grow with the data.
    template_prefixes_df = broadcast(
        explode_prefixes(templates_df, "wanted", col("needed"))
    )
    length_filter = size("present") >= col("needed")
    remaining_tokens = least(
        size("present") - col("present_place"), size("wanted") - col("wanted_place")
    )
    candidates_df = block_prefixes_df.join(template_prefixes_df, "rank").filter(
        length_filter & (remaining_tokens >= col("needed"))
    )
    overlap = size(array_intersect("present", "wanted"))
    return candidates_df.filter(overlap >= col("needed")).withColumn(
        "containment", overlap / size("wanted")
    )


def _build_template_sets(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], threshold: float
) -> DataFrame:
    def extract_bigrams(text: str) -> list[str]:
        return sorted(set(map(" ".join, pairwise(re.findall(WORD, text.lower())))))

    rows = [
        (label, extract_bigrams(text))
        for label, texts in templates.items()
        for text in texts
    ]
    required_overlap = ceil(
        size("tokens") * lit(threshold).cast("decimal(10, 9)")
    ).cast("int")
    return create_literal_df(
        spark, rows, "label string, tokens array<string>"
    ).withColumn("needed", required_overlap)


def _known_bigrams(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return the distinct bigrams of ``words`` that appear in ``vocabulary``.

    Other bigrams cannot contribute to any overlap, and most can be pruned by their first word.
    """
    first_words = sorted({token.partition(" ")[0] for token in vocabulary})
    bigrams = transform(
        words,
        lambda word, idx: when(
            word.isin(first_words), concat_ws(" ", word, get(words, idx + 1))
        ),
    )
    return F.filter(array_distinct(bigrams), lambda bigram: bigram.isin(vocabulary))


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_occurrences(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_,
                (
                    get(words, start + offset) == word
                    for offset, word in enumerate(phrase)
                ),
            )

        starts = F.filter(sequence(lit(0), size(words) - 1), matches_at)
        occurrences = transform(
            starts, lambda start: struct(start.alias("word"), lit(label).alias("label"))
        )
        return when(array_contains(words, max(phrase, key=len)), occurrences).otherwise(
            array()
        )

    mentions_per_phrase = array(
        *(find_occurrences(phrase.split(), label) for phrase, label in phrases.items())
    )
    return sort_array(
        flatten(
            mentions_per_phrase.cast(
                "array<array<struct<word: bigint, label: string>>>"
            )
        )
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)
