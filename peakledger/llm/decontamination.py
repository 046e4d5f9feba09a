"""Benchmark decontamination: detect and remove training text that overlaps with benchmark items.

The items are indexed in a generalised suffix automaton, which accepts every word n-gram of every item. It is built
online in linear time, following Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985).
A single pass over each document finds the longest benchmark match ending at each word. Documents are never
shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakledger.llm.batches import (
    ALPHANUMERIC_TRANSLATION,
    Columns,
    TokenizedTexts,
    apply_text_udf,
    split_words,
)
from peakledger.llm.texts import sanitize_text, replace_spans, prefix_scan
from peakledger.sources.scratch import new_scratch_path

ROOT = 0
ELLIPSIS = "\N{HORIZONTAL ELLIPSIS}"

_SPANS_SCHEMA = "array<struct<start: int, end: int, first_word: int, end_word: int>>"

BenchmarkItem = tuple[str | None, list[bytes]]


@dataclass(frozen=True)
class OverlapLimits:
    """Thresholds for detecting benchmark overlap.

    A match must be at least ``window`` words long or cover an entire item. A document is contaminated when matches
    cover at least ``coverage_percent`` of its words. Each automaton indexes up to ``automaton_words`` words, using
    about 400 bytes per word on every worker. A larger benchmark is split into chunks and the documents are scanned
    once per chunk, which does not affect the result.
    """

    window: int = 13
    coverage_percent: int = 5
    automaton_words: int = 500_000


class SuffixAutomaton:
    """Generalised suffix automaton in which each state represents the substrings with the same end positions.

    For each state, ``lengths`` holds the length of its longest substring and ``links`` holds its suffix link.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._new_state({}, ROOT, self.lengths[state] + 1)
        while state >= ROOT and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor on ``token`` with length ``lengths[state] + 1``, cloning the target if necessary."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def longest_matches(
        self, tokens: Iterable[int], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, state, length)`` for the longest match at each end position, if it reaches ``min_length``."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state, length = ROOT, 0
        for end, token in enumerate(tokens, 1):
            while state != ROOT and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(token, ROOT)
            length = 0 if state == ROOT else length + 1
            if length >= min_length:
                yield end, state, length

    def shortest_first(self) -> list[int]:
        """Return the non-root states sorted by length, so each follows the target of its suffix link."""
        return sorted(range(1, len(self.moves)), key=self.lengths.__getitem__)


class _ItemMatcher:
    """Matches texts against benchmark items, mapping each n-gram's automaton state to the items that contain it."""

    def __init__(self, items: Sequence[BenchmarkItem], window: int):
        self._numbers: dict[bytes, int] = {}
        sequences = [
            [self._numbers.setdefault(word, len(self._numbers)) for word in words]
            for _, words in items
        ]
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = min([window, *map(len, sequences)])
        states = automaton.shortest_first()
        links = automaton.links

        window_states = list(range(len(links)))
        for state in states:
            if automaton.lengths[links[state]] >= window:
                window_states[state] = window_states[links[state]]
        self._items: dict[int, set[str | None]] = defaultdict(set)
        for (item_id, _), sequence in zip(items, sequences, strict=True):
            for _, state, _ in automaton.longest_matches(
                sequence, min(window, len(sequence))
            ):
                self._items[window_states[state]].add(item_id)
        self._widths = {
            state: min(window, automaton.lengths[state]) for state in self._items
        }

        self._next_window = [ROOT] * len(links)
        for state in states:
            self._next_window[state] = (
                state if state in self._items else self._next_window[links[state]]
            )

    def _windows(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield ``(first_word, end_word, state)`` for each matching n-gram, ordered by end position."""
        tokens = words.looked_up(self._numbers)
        # Out-of-vocabulary words reset the automaton to its root, so only scan the runs between them.
        in_vocab = tokens >= 0
        bounds = np.flatnonzero(
            np.diff(2 * words.texts + in_vocab, prepend=-1, append=-1)
        )
        runs = np.flatnonzero(
            in_vocab[bounds[:-1]] & (np.diff(bounds) >= self._shortest)
        )
        for start, stop in zip(
            bounds[runs].tolist(), bounds[runs + 1].tolist(), strict=True
        ):
            for end, state, length in self._automaton.longest_matches(
                tokens[start:stop].tolist(), self._shortest
            ):
                while (state := self._next_window[state]) != ROOT:
                    if self._widths[state] <= length:
                        yield start + end - self._widths[state], start + end, state
                    state = self._automaton.links[state]

    def scan(self, texts: list[bytes]) -> Columns:
        """Return the word count, matched spans and matching item IDs for each text."""
        words = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
        passages = [[] for _ in texts]
        states = [set() for _ in texts]
        for start, end, state in self._windows(words):
            text_idx = words.texts[start]
            while passages[text_idx] and passages[text_idx][-1][1] > start:
                start = min(start, passages[text_idx].pop()[0])
            passages[text_idx].append((start, end))
            states[text_idx].add(state)
        return {
            "n_words": words.counts,
            "spans": [
                list(_passage_spans(texts[i], words, i, ranges))
                for i, ranges in enumerate(passages)
            ],
            "item_ids": [
                list(set().union(*(self._items[state] for state in matched)) - {None})
                for matched in states
            ],
        }


def _passage_spans(
    text: bytes, words: TokenizedTexts, text_idx: int, passages: list[tuple[int, int]]
) -> Iterator[tuple[int, ...]]:
    """Yield each passage's code point and word offsets, relative to the start of the text at ``text_idx``."""
    byte_offset = words.text_starts[text_idx]
    word_offset = words.bounds[text_idx]
    bytes_read = end = 0
    for first_word, end_word in passages:
        start_byte = words.starts[first_word] - byte_offset
        end_byte = words.ends[end_word - 1] - byte_offset
        start = end + len(text[bytes_read:start_byte].decode())
        bytes_read = end_byte
        end = start + len(text[start_byte:end_byte].decode())
        yield start, end, first_word - word_offset, end_word - word_offset


def _iter_benchmark_chunks(
    benchmark: DataFrame, max_words: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield one or more chunks of items, fetching one partition at a time and skipping items without words."""
    chunk, n_words = [], 0
    for item_id, text in benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text")
    ).toLocalIterator():
        if words := split_words(text, ALPHANUMERIC_TRANSLATION):
            if chunk and n_words + len(words) > max_words:
                yield chunk
                chunk, n_words = [], 0
            chunk.append((item_id, words))
            n_words += len(words)
    yield chunk


def _add_findings(df: DataFrame, matcher: Broadcast[_ItemMatcher]) -> DataFrame:
    schema = f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>"
    return df.withColumn(
        "found",
        apply_text_udf("row.text", lambda texts: matcher.value.scan(texts), schema),
    ).select(
        "row",
        "found.n_words",
        F.sort_array(F.concat("spans", "found.spans")).alias("spans"),
        F.sort_array(F.array_union("item_ids", "found.item_ids")).alias("item_ids"),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. Spans from different benchmark chunks may overlap."""
    prev_max_ends = F.array_prepend(prefix_scan(spans["end_word"], F.greatest), 0)
    deltas = F.zip_with(
        spans,
        prev_max_ends,
        lambda span, end: span["end_word"] - F.greatest(span["first_word"], end),
    )
    return F.aggregate(
        deltas,
        F.lit(0).cast("long"),
        lambda acc, delta: acc + F.greatest(delta, F.lit(0)),
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, limits: OverlapLimits
) -> DataFrame:
    """Return each document as a ``row`` struct with its matches, holding one benchmark chunk in memory at a time."""
    spark = docs.sparkSession
    df = docs.select(
        F.struct("*").alias("row"),
        F.array().cast(_SPANS_SCHEMA).alias("spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    scratch_dir = new_scratch_path(spark, "decontamination")
    matcher = None
    for chunk_idx, items in enumerate(
        _iter_benchmark_chunks(benchmark, limits.automaton_words)
    ):
        if matcher is not None:
            # Alternate between two paths so that a pass never overwrites its own input.
            df.write.mode("overwrite").parquet(f"{scratch_dir}/{chunk_idx % 2}")
            df = spark.read.parquet(f"{scratch_dir}/{chunk_idx % 2}")
            matcher.destroy()
        matcher = spark.sparkContext.broadcast(_ItemMatcher(items, limits.window))
        df = _add_findings(df, matcher)

    n_hit = F.col("n_hit")
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= limits.coverage_percent * F.col("n_words")
    )
    return df.withColumn("n_hit", _count_covered_words(F.col("spans"))).withColumn(
        "contaminated", is_contaminated
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, sorted ``item_ids`` and ``spans`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of letters and digits, with ASCII letters
    lowercased. ``n_hit`` counts the words inside matched spans. Null and empty texts have no words in either input.
    Items with a null ID still match but are omitted from ``item_ids``, which is deduplicated. An empty benchmark
    matches nothing.

    Texts are not truncated. Every input row produces one output row, including duplicates and rows with null IDs.
    Empty input returns no rows, and extra columns are ignored.
    """
    scanned = _scan_documents(docs.select("doc_id", "text"), benchmark, limits)
    return scanned.select(
        "row.doc_id", "n_words", "n_hit", "contaminated", "item_ids", "spans"
    )


def _choose_placeholder(benchmark: DataFrame) -> str:
    """Return a bracketed run of ellipses. It counts as a word, so it is made longer than any run in the benchmark."""
    ellipsis_runs = F.regexp_extract_all(sanitize_text("text"), F.lit(f"({ELLIPSIS}+)"))
    longest_run = benchmark.agg(F.max(F.array_max(ellipsis_runs))).first()[0] or ""
    return f"[{longest_run}{ELLIPSIS}]"


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Drop contaminated rows and redact matched spans from the rest. Rows without matches are unchanged.

    Each span is replaced with a placeholder word so that the surrounding words cannot form a new match.
    """
    retained_docs = _scan_documents(docs, benchmark, limits).filter(
        ~F.col("contaminated")
    )
    return replace_spans(retained_docs, _choose_placeholder(benchmark))


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words in each document match the benchmark, with a SHA-256 digest of the matching item IDs."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{input_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
