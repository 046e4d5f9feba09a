"""License detection: an exact containment join between text blocks and license notice templates.

Tokens are word bigrams, so prose that merely uses the same words as a notice does not match. A block matches a
template if it contains enough of the template's distinct tokens. Tokens are ordered by the number of blocks in the
corpus that contain them, so a matching block must contain one of the template's few rarest tokens, its prefix. Only
those blocks are candidates, and the length and positional filters prune most of them before verification.
The templates are shipped to the executors, so no text is shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakledger.llm.batches import (
    ALPHANUMERIC_TRANSLATION,
    Columns,
    TokenizedTexts,
    distinct,
    parent_indices,
    apply_text_udf,
    split_words,
    initialize_workers,
    iter_text_chunks,
)
from peakledger.llm.texts import sanitize_text

# License names, matched as consecutive words anywhere in a text.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# License families whose SPDX identifiers start with the family label.
SPDX_FAMILIES = (
    "agpl",
    "apache",
    "bsd",
    "cc0",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl",
    "unlicense",
)

# The Creative Commons licenses, with their conditions spelled out.
CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Sentences from license texts and their standard notices. Longer templates also match with minor edits.
TEMPLATES = (
    *((label, f"SPDX-License-Identifier: {label}") for label in SPDX_FAMILIES),
    *((label, label) for label in CREATIVE_COMMONS),
    *(
        (label, f"Creative Commons {conditions}")
        for label, conditions in CREATIVE_COMMONS.items()
    ),
    ("gpl", "This work is licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    (
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("all-rights-reserved", "All rights reserved"),
)

# A block ends at a blank line or at a line that ends a sentence, so a line-wrapped sentence stays in one block.
_BLOCK_DELIMITER = re.compile(rb"[.!?\n][ \t\r]*+\n")
_FINDINGS_SCHEMA = (
    "n_words long, phrases array<struct<first_word: long, label: string>>, "
    "matches array<struct<first_word: long, end_word: long, label: string, containment: double, best: boolean>>"
)

# (label, text) pairs.
Notices = Sequence[tuple[str, str]]


class _TokenVocabulary:
    """Word IDs for a collection of notices, and the sorted ``codes`` of the template tokens.

    A token is a word bigram. A single-word template has no bigrams, so its unigram is used instead.
    """

    def __init__(self, phrases: Notices, templates: Notices):
        words = {
            word
            for _, text in (*phrases, *templates)
            for word in split_words(text, ALPHANUMERIC_TRANSLATION)
        }
        self.word_numbers = {
            word: word_id for word_id, word in enumerate(sorted(words))
        }
        self.codes = np.array(
            sorted({code for _, text in templates for code in self._codes(text)}),
            np.int64,
        )

    def code(
        self, first_id: np.ndarray | int, second_id: np.ndarray | int = -1
    ) -> np.ndarray | int:
        """Encode a unigram or bigram of word IDs as an integer."""
        return first_id * (len(self.word_numbers) + 1) + second_id + 1

    def words_of(self, text: str) -> list[int]:
        """Return the word IDs of a notice."""
        return [
            self.word_numbers[word]
            for word in split_words(text, ALPHANUMERIC_TRANSLATION)
        ]

    def _codes(self, template: str) -> list[int]:
        word_ids = self.words_of(template)
        return [self.code(*bigram) for bigram in pairwise(word_ids)] or [
            self.code(*word_ids)
        ]

    def tokens_of(self, template: str) -> np.ndarray:
        """Return the indices of a template's tokens in ``codes``."""
        return np.searchsorted(self.codes, self._codes(template))


class _BlockTokenSets:
    """Text blocks, each represented by the sorted, distinct ``ranks`` of the template tokens it contains."""

    def __init__(self, texts: list[bytes], vocab: _TokenVocabulary, ranks: np.ndarray):
        self.words = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
        self.word_numbers = self.words.looked_up(vocab.word_numbers)
        block_ends = [
            match.end() for match in _BLOCK_DELIMITER.finditer(b" ".join(texts))
        ]
        self.bounds = distinct(
            np.concatenate(
                [self.words.bounds, np.searchsorted(self.words.starts, block_ends)]
            )
        )
        positions = np.flatnonzero(self.word_numbers >= 0)
        word_ids = self.word_numbers[positions].astype(np.int64)
        blocks = parent_indices(np.diff(self.bounds))[positions]
        bigram_starts = np.flatnonzero(
            (np.diff(positions) == 1) & (np.diff(blocks) == 0)
        )
        codes = np.concatenate(
            [
                vocab.code(word_ids),
                vocab.code(word_ids[bigram_starts], word_ids[bigram_starts + 1]),
            ]
        )
        in_vocab = np.isin(codes, vocab.codes)
        token_ranks = ranks[np.searchsorted(vocab.codes, codes[in_vocab])]
        entries = distinct(
            np.concatenate([blocks, blocks[bigram_starts]])[in_vocab] * len(ranks)
            + token_ranks
        )
        self.entry_blocks, self.entry_ranks = np.divmod(entries, len(ranks))

    def having_any(self, ranks: list[int]) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the start and end word offsets and the token ranks of each block containing any of ``ranks``."""
        for block in distinct(self.entry_blocks[np.isin(self.entry_ranks, ranks)]):
            start, end = np.searchsorted(self.entry_blocks, [block, block + 1])
            yield self.bounds[block], self.bounds[block + 1], self.entry_ranks[
                start:end
            ].tolist()

    def places_of(self, phrase: list[int]) -> np.ndarray:
        """Return the starting word offset of each occurrence of ``phrase`` that lies within a single text."""
        starts = np.flatnonzero(self.word_numbers == phrase[0])
        starts = starts[
            starts + len(phrase) <= self.words.bounds[self.words.texts[starts] + 1]
        ]
        for offset, word_id in enumerate(phrase):
            starts = starts[self.word_numbers[starts + offset] == word_id]
        return starts


class _NoticeIndex:
    """Phrases as word IDs and templates as token ranks, with an inverted index on the template prefixes."""

    def __init__(
        self,
        vocab: _TokenVocabulary,
        ranks: np.ndarray,
        phrases: Notices,
        templates: Notices,
        containment: Fraction,
    ):
        self._tokens, self._ranks = vocab, ranks
        self._phrases = [(label, vocab.words_of(text)) for label, text in phrases]
        self._labels = [label for label, _ in templates]
        self._sets = [
            frozenset(ranks[vocab.tokens_of(text)].tolist()) for _, text in templates
        ]
        self._needed = [math.ceil(containment * len(tokens)) for tokens in self._sets]
        self._prefixes: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template, tokens in enumerate(self._sets):
            for position, rank in enumerate(
                sorted(tokens)[: len(tokens) - self._needed[template] + 1]
            ):
                self._prefixes[rank].append((template, len(tokens) - position))

    def _join(self, block: list[int]) -> dict[int, frozenset[int]]:
        """Map each template that matches the block to the tokens they have in common."""
        seen, matches = set(), {}
        for position, rank in enumerate(block):
            for template, n_remaining in self._prefixes.get(rank, ()):
                min_overlap = self._needed[template]
                if template in seen or len(block) < min_overlap:
                    continue
                seen.add(template)
                # Positional filter: this is the first common token, so only later tokens can add to the overlap.
                if min(n_remaining, len(block) - position) >= min_overlap:
                    if (
                        len(
                            common := self._sets[template].intersection(
                                block[position:]
                            )
                        )
                        >= min_overlap
                    ):
                        matches[template] = common
        return matches

    def _matches(self, block: list[int]) -> Iterator[tuple[str, float, bool]]:
        common = self._join(block)
        scores = {
            template: (len(tokens), len(tokens) / len(self._sets[template]))
            for template, tokens in common.items()
        }
        for template in sorted(common):
            is_dominated = any(
                common[template] <= common[other] and scores[template] < scores[other]
                for other in common
            )
            yield self._labels[template], scores[template][1], not is_dominated

    def scan(self, texts: list[bytes]) -> Columns:
        """Find phrase and template matches in ``texts`` and return the columns of ``_FINDINGS_SCHEMA``."""
        blocks = _BlockTokenSets(texts, self._tokens, self._ranks)
        words = blocks.words
        phrases = [[] for _ in texts]
        matches = [[] for _ in texts]
        for label, phrase in self._phrases:
            for start in blocks.places_of(phrase):
                phrases[words.texts[start]].append(
                    (start - words.bounds[words.texts[start]], label)
                )
        for start, end, block in blocks.having_any(list(self._prefixes)):
            offset = words.bounds[words.texts[start]]
            matches[words.texts[start]] += [
                (start - offset, end - offset, *match) for match in self._matches(block)
            ]
        return {
            "n_words": words.counts,
            "phrases": list(map(sorted, phrases)),
            "matches": matches,
        }


def _rank_by_frequency(docs: DataFrame, vocab: _TokenVocabulary) -> np.ndarray:
    """Rank tokens by the number of blocks in the corpus that contain them, rarest first."""
    token_ids = np.arange(len(vocab.codes))

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(token_ids), np.int64)
        for texts in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            counts += np.bincount(
                _BlockTokenSets(texts, vocab, token_ids).entry_ranks,
                minlength=len(token_ids),
            )
        yield pa.record_batch(
            {"number": np.flatnonzero(counts), "blocks": counts[counts > 0]}
        )

    initialize_workers(docs.sparkSession)
    partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_blocks, "number long, blocks long"
    )
    frequencies = dict(partial_counts.groupBy("number").sum("blocks").collect())
    return np.argsort(
        np.argsort(
            [frequencies.get(token_id, 0) for token_id in token_ids], kind="stable"
        )
    )


def find_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    containment: float = 0.9,
    phrases: Notices = PHRASES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the positions of ``phrases`` and the template ``matches`` for each row.

    Words are ASCII-lowercased runs of letters and digits, indexed from 0. A block matches if it contains at least
    the ``containment`` fraction of a template's bigrams. Related licenses have similar notices, so a match is marked
    ``best`` unless another match in the same block covers a strict superset of its bigrams, or the same bigrams with
    higher containment. Ties are all marked ``best``.

    Texts are scanned without truncation, and a null or empty text has no words and no findings. Duplicate rows and
    rows with null IDs each produce an output row. Empty input returns no rows, and other columns are ignored.
    """
    notice_words = [
        split_words(text, ALPHANUMERIC_TRANSLATION)
        for _, text in (*phrases, *templates)
    ]
    if not all(notice_words) or not 0 < containment <= 1:
        raise ValueError(
            "Every phrase and template needs a word, and the containment must be above 0 and at most 1"
        )
    vocab = _TokenVocabulary(phrases, templates)
    threshold = Fraction(containment).limit_denominator(1_000_000)
    index = _NoticeIndex(
        vocab, _rank_by_frequency(docs, vocab), phrases, templates, threshold
    )
    return docs.select(
        "doc_id", apply_text_udf("text", index.scan, _FINDINGS_SCHEMA).alias("found")
    ).select("doc_id", "found.*")


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's licenses. The score is 1 for a phrase match, else the highest containment, else 0."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")

    phrase_labels = F.col("phrases.label")
    template_labels = F.filter("matches", lambda match: match["best"])["label"]
    score = F.coalesce(
        F.when(F.size("phrases") > 0, 1.0),
        F.array_max("matches.containment"),
        F.lit(0.0),
    )
    return find_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(phrase_labels)), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.sort_array(F.array_union(phrase_labels, template_labels)), ","
        ).alias("labels"),
        score.alias("score"),
    )
