"""Collocation mining: find the phrases in each language whose words occur together far more often than apart.

Phrases are counted in a HAT-trie, following Askitis and Sinha, "HAT-trie: A Cache-conscious Trie-based Data Structure
for Strings" (2007): a shallow trie of word ids whose leaves are hash containers that burst when full.

1. Each task inserts the n-gram starting at every position into its trie. A phrase's count is the sum of its subtree.
2. When the trie reaches its memory limit, whole subtrees are spilled as one sorted run per prefix partition.
3. Spark shuffles the runs, and each partition merges its runs and emits the frequent phrases.

The partition key is the phrase's prefix up to and including its first uncommon word. The subtree of "the" is thus
partitioned by the second word and that of "of the" by the third, which avoids skew from hot prefixes. Scoring uses
regular Spark joins.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakledger.llm.batches import (
    HASH_MULTIPLIER,
    SEPARATOR,
    TokenizedTexts,
    distinct,
    offsets,
    pack_strings,
    iter_row_chunks,
    split_on_separator,
    initialize_workers,
)
from peakledger.llm.texts import sanitize_text
from peakledger.llm.word_counts import count_words, floor_ratio
from peakledger.operators.keyed import salted_join
from peakledger.sources.scratch import materialize

SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
# Phrases never span these delimiters.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
# Limit the number of common words to cap their broadcast size at 32 MB.
MAX_COMMON_WORDS = 1 << 22

_TRANSLATION_TABLE = bytes.maketrans(
    SEGMENT_DELIMITERS + b"\t", b" " * (len(SEGMENT_DELIMITERS) + 1)
).lower()
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_RUNS_SCHEMA = "partition long, words binary, entries binary"
_COUNTS_SCHEMA = "lang string, phrase string, count long"


@dataclass(frozen=True)
class MiningSettings:
    """Settings for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is dropped if a longer
    candidate containing it has at least ``nested_percent`` percent of its count. Up to ``top`` phrases are returned
    per language.

    The other four settings bound per-task work and never affect the result. A container has ``2 ** container_bits``
    slots, and a trie spills at ``spill_entries`` entries. A partition holds the phrases of about ``partition_words``
    positions. A spill is split into at most ``fan_out`` runs; higher partition counts take additional merge passes.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50
    top: int = 2000
    container_bits: int = 17
    spill_entries: int = 1_000_000
    partition_words: int = 1_000_000
    fan_out: int = 1024

    def __post_init__(self) -> None:
        sizes = (
            self.min_count,
            self.top,
            self.container_bits,
            self.spill_entries,
            self.partition_words,
        )
        if not 2 <= self.max_words <= 5 or self.fan_out < 2 or min(sizes) < 1:
            raise ValueError(
                "Phrases have 2 to 5 words, the fan-out is at least 2, and all sizes must be positive"
            )


# HAT-trie. Each key bit-packs a phrase's word ids, with the first word in the highest bits. Id 0 is padding.


class HashContainer:
    """A linear-probing hash table of counts per key, with a maximum load factor of 0.5."""

    def __init__(self, bits: int):
        self.bits, self.size = bits, 0
        self._keys, self._counts = np.zeros((2, 1 << bits), np.int64)

    def has_room(self, keys: np.ndarray) -> bool:
        """Return whether ``keys`` would fit even if all of them are new."""
        return 2 * (self.size + len(keys)) <= len(self._keys)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts for distinct keys. Probing is vectorized: on a collision, one key wins and the rest advance."""
        slots = ((keys.view(np.uint64) * HASH_MULTIPLIER) >> (64 - self.bits)).view(
            np.int64
        )
        while len(keys):
            was_empty = self._keys[slots] == 0
            self._keys[slots[was_empty]] = keys[was_empty]
            is_match = self._keys[slots] == keys
            self._counts[slots[is_match]] += counts[is_match]
            self.size += np.count_nonzero(was_empty & is_match)
            collided = np.flatnonzero(~is_match)
            keys = keys[collided]
            counts = counts[collided]
            slots = (slots[collided] + 1) % len(self._keys)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and their counts in arbitrary order."""
        occupied = np.flatnonzero(self._keys)
        return self._keys[occupied], self._counts[occupied]


class TrieNode:
    """A trie node that branches on one word position. ``firsts[i]`` is the lower bound of child ``i``'s key range.

    A child is either a container for a range of word ids or a node for a single id. A full container is split into
    narrower ranges, and bursts into a node when the keys of a single word would overflow it.
    """

    def __init__(self, shift: int, word_bits: int, container_bits: int):
        self._shift = shift
        self._word_bits = word_bits
        self._container_bits = container_bits
        self.firsts = [0]
        self.children: list[HashContainer | TrieNode] = [HashContainer(container_bits)]

    @property
    def size(self) -> int:
        """The number of keys in the subtree."""
        return sum(child.size for child in self.children)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts for ``keys``, which must be distinct and sorted."""
        bounds = [*np.searchsorted(keys, self.firsts), len(keys)]
        for i in np.flatnonzero(np.diff(bounds))[::-1]:
            child = self.children[i]
            child_slice = slice(bounds[i], bounds[i + 1])
            if isinstance(child, TrieNode) or child.has_room(keys[child_slice]):
                child.add(keys[child_slice], counts[child_slice])
            else:
                stored_keys, stored_counts = child.items()
                merged_keys, inverse = np.unique(
                    np.concatenate([stored_keys, keys[child_slice]]),
                    return_inverse=True,
                )
                totals = np.bincount(
                    inverse, np.concatenate([stored_counts, counts[child_slice]])
                ).astype(np.int64)
                lower_bounds, children = zip(
                    *self._burst(self.firsts[i], merged_keys, totals), strict=True
                )
                self.firsts[i : i + 1], self.children[i : i + 1] = (
                    lower_bounds,
                    children,
                )

    def _burst(
        self, lower_bound: int, keys: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, "HashContainer | TrieNode"]]:
        child = HashContainer(self._container_bits)
        prefixes = keys >> self._shift
        if not child.has_room(keys):
            if prefixes[0] != prefixes[-1]:
                pivot = max(prefixes[len(prefixes) // 2], prefixes[0] + 1)
                split = np.searchsorted(prefixes, pivot)
                yield from self._burst(lower_bound, keys[:split], counts[:split])
                yield from self._burst(
                    int(pivot) << self._shift, keys[split:], counts[split:]
                )
                return
            child = TrieNode(
                self._shift - self._word_bits, self._word_bits, self._container_bits
            )
        child.add(keys, counts)
        yield lower_bound, child

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys in the subtree and their counts."""
        keys, counts = zip(*(child.items() for child in self.children), strict=True)
        return np.concatenate(keys), np.concatenate(counts)


# Sorted runs


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def _argsort_phrases(ids: np.ndarray, n_words: int, kind: str) -> np.ndarray:
    """Return the indices that sort phrases by word id. A stable sort detects and merges presorted runs."""
    if (n_words + 1) ** len(ids) >= 2**63:
        return np.lexsort(ids[::-1])
    return np.argsort(np.ravel_multi_index(ids, [n_words + 1] * len(ids)), kind=kind)


@dataclass(frozen=True)
class Run:
    """A sorted run of distinct phrases and their ``counts``. Word ``k`` of phrase ``i`` is ``words[ids[k, i] - 1]``.

    Each run has its own sorted dictionary of ``"<lang> <word>"`` entries. All runs therefore share one sort order
    without a corpus-wide dictionary, and distinct phrases never collide.
    """

    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        words: pa.Array,
        ids: np.ndarray,
        counts: np.ndarray,
        kind: str = "quicksort",
    ) -> "Run":
        """Build a run by sorting the distinct words and their phrases, summing the counts of duplicate phrases."""
        word_order = pc.sort_indices(words).to_numpy()
        ids = np.concatenate([[0], np.argsort(word_order) + 1], dtype=np.int32)[ids]
        phrase_order = _argsort_phrases(ids, len(words), kind)
        return cls(
            words.take(word_order), ids.take(phrase_order, axis=1), counts[phrase_order]
        ).prefixes(len(ids))

    @classmethod
    def merged(cls, runs: pa.Table) -> "Run":
        """Merge serialized runs, one per row, into a single run."""
        buffers = [zstandard.decompress(packed) for packed in runs["words"].to_pylist()]
        words = split_on_separator(b"".join(buffers)).dictionary_encode()
        id_maps = np.split(
            words.indices.to_numpy() + 1,
            np.cumsum([buf.count(SEPARATOR) for buf in buffers])[:-1],
        )
        ids, counts = [], []
        for id_map, packed in zip(id_maps, runs["entries"].to_pylist(), strict=True):
            *run_ids, run_counts = _unpack_entries(packed)
            ids.append(np.insert(id_map, 0, 0)[np.stack(run_ids)])
            counts.append(run_counts.copy())
        return cls.of(
            words.dictionary, np.hstack(ids), np.concatenate(counts), kind="stable"
        )

    def prefixes(self, length: int) -> "Run":
        """Group phrases by their first ``length`` words and sum the counts."""
        ids = self.ids[:length]
        group_starts = np.flatnonzero(np.diff(ids, prepend=-1).any(axis=0))
        return Run(
            self.words,
            ids.take(group_starts, axis=1),
            np.add.reduceat(self.counts, group_starts),
        )

    def _routes(self, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's word hash and whether the word is common, meaning the partition prefix extends past it."""
        hashes = np.insert(_hash_words(self.words), 0, 0)
        return hashes, np.searchsorted(common, hashes) < np.searchsorted(
            common, hashes, "right"
        )

    def spill(self, common: np.ndarray, partitions: int) -> pa.Table:
        """Hash-partition the phrases by prefix and return one serialized run per non-empty partition."""
        hashes, is_common = self._routes(common)
        prefix_hashes = np.zeros(len(self.counts), np.uint64)
        active = np.arange(len(self.counts))
        for ids in self.ids:
            prefix_hashes[active] = (
                prefix_hashes[active] * HASH_MULTIPLIER + hashes[ids[active]]
            )
            active = active[is_common[ids[active]]]
        partition_ids = (prefix_hashes % partitions).astype(
            np.min_scalar_type(partitions)
        )
        order = np.argsort(partition_ids, kind="stable")
        used_partitions, sizes = np.unique(partition_ids, return_counts=True)

        words = []
        entries = []
        id_map = np.zeros(len(hashes), np.int32)
        for start, end in pairwise(offsets(sizes)):
            ids = self.ids.take(order[start:end], axis=1)
            used_ids = distinct(ids[ids > 0])
            id_map[used_ids] = np.arange(len(used_ids)) + 1
            words.append(pack_strings(self.words.take(used_ids - 1)))
            entries.append(
                _pack_entries(np.vstack([id_map[ids], self.counts[order[start:end]]]))
            )
        return pa.table(
            {
                "partition": used_partitions.astype(np.int64),
                "words": words,
                "entries": entries,
            }
        )

    def frequent_phrases(self, common: np.ndarray, min_count: int) -> pa.Table:
        """Return phrases that reach ``min_count`` locally, plus partial counts for those split across partitions."""
        _, is_common = self._routes(common)
        tagged = pc.split_pattern(
            self.words.cast(pa.string()), " ", max_splits=1, reverse=True
        )
        tables = []
        langs = pc.list_element(tagged, 0)
        words = pc.list_element(tagged, 1)
        for length in range(2, len(self.ids) + 1):
            ngrams = self.prefixes(length)
            is_partial = is_common[ngrams.ids].all(axis=0) & (length < len(self.ids))
            selected = np.flatnonzero(
                (ngrams.ids[-1] > 0) & ((ngrams.counts >= min_count) | is_partial)
            )
            ids = ngrams.ids[:, selected] - 1
            phrases = pc.binary_join_element_wise(*map(words.take, ids), " ")
            tables.append(
                pa.table(
                    {
                        "lang": langs.take(ids[0]),
                        "phrase": phrases,
                        "count": ngrams.counts[selected],
                    }
                )
            )
        return pa.concat_tables(tables)


def _pack_entries(columns: np.ndarray) -> bytes:
    """Downcast integer columns to the smallest unsigned type that fits, then byte-shuffle and compress them."""
    width = np.min_scalar_type(columns.max()).itemsize
    byte_planes = columns.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([len(columns), width]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack_entries(packed: bytes) -> np.ndarray:
    n_columns, width = packed[:2]
    byte_planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        width, -1
    )
    return (
        np.frombuffer(byte_planes.T.tobytes(), f"<u{width}")
        .reshape(n_columns, -1)
        .astype(np.int64)
    )


# Counting


class PhraseTrie:
    """A trie of phrase counts, with the dictionary that maps its words to ids."""

    def __init__(self, settings: MiningSettings):
        self._bits = 63 // settings.max_words
        self._shifts = [self._bits * i for i in reversed(range(settings.max_words))]
        self._words = pa.array([], pa.binary())
        self._spill_entries = settings.spill_entries
        self.root = TrieNode(self._shifts[0], self._bits, settings.container_bits)
        # Limit the phrases per ``add`` call so that their new words use less than half of the id space.
        self.most_per_call = (1 << self._bits) // 2 // settings.max_words - 1

    def add(self, words: pa.Array, phrases: np.ndarray) -> None:
        """Count phrases. Each column of ``phrases`` holds 1-based indices into ``words``, padded with 0."""
        used_indices = distinct(phrases[phrases > 0])
        ids = np.zeros(len(words) + 1, np.int64)
        ids[used_indices] = (
            pc.index_in(words.take(used_indices - 1), self._words)
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        new_indices = used_indices[ids[used_indices] == 0]
        ids[new_indices] = len(self._words) + 1 + np.arange(len(new_indices))
        self._words = pa.concat_arrays([self._words, words.take(new_indices - 1)])
        keys = sum(
            ids[row] << shift for row, shift in zip(phrases, self._shifts, strict=True)
        )
        self.root.add(*np.unique(keys, return_counts=True))

    def is_full(self) -> bool:
        """Return whether the trie has reached its spill threshold or could run out of word ids on the next ``add``."""
        return (
            self.root.size >= self._spill_entries
            or 2 * len(self._words) >= 1 << self._bits
        )

    def sorted_run(self) -> Run:
        """Return all phrases and their counts as a sorted run."""
        keys, counts = self.root.items()
        ids = np.stack(
            [(keys >> shift) % (1 << self._bits) for shift in self._shifts],
            dtype=np.int32,
        )
        return Run.of(self._words, ids, counts)


def _windows(
    langs: pa.Array, texts: list[bytes], max_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct language-tagged words and the longest n-gram at each position, omitting unigrams."""
    words = TokenizedTexts(texts, _TRANSLATION_TABLE)
    langs = langs.cast(pa.binary()).dictionary_encode()
    n_langs = len(langs.dictionary)
    n_words = len(words.ids)
    tagged = pa.array(
        words.ids * np.int64(n_langs) + langs.indices.to_numpy()[words.texts]
    ).dictionary_encode()
    word_ids, lang_ids = np.divmod(tagged.dictionary.to_numpy(), n_langs)
    decoded = langs.dictionary.take(lang_ids), pa.array(
        words.vocabulary, pa.binary()
    ).take(word_ids)

    segment_ends = np.flatnonzero(
        _IS_SEGMENT_DELIMITER[np.frombuffer(b" ".join(texts), np.uint8)]
    )
    continues_segment = np.ones(n_words + 1, bool)
    continues_segment[words.bounds] = continues_segment[
        np.searchsorted(words.starts, segment_ends)
    ] = False
    phrases = np.zeros((max_words, n_words + 1), np.int32)
    phrases[0, :-1] = tagged.indices.to_numpy() + 1
    for prev_row, row in pairwise(phrases):
        row[:-1] = prev_row[1:] * continues_segment[1:]
    return pc.binary_join_element_wise(*decoded, b" "), phrases.compress(
        phrases[1] > 0, axis=1
    )


def _count_and_spill(
    batches: Iterator[pa.RecordBatch],
    common: Broadcast,
    partitions: int,
    settings: MiningSettings,
) -> Iterator[pa.RecordBatch]:
    trie = PhraseTrie(settings)
    for chunk, texts in iter_row_chunks(batches):
        words, phrases = _windows(chunk["lang"], texts, settings.max_words)
        for start in range(0, phrases.shape[1], trie.most_per_call):
            trie.add(words, phrases[:, start : start + trie.most_per_call])
            if trie.is_full():
                run = trie.sorted_run()
                trie = PhraseTrie(settings)
                yield from run.spill(common.value, partitions).to_batches()
    if trie.root.size:
        yield from trie.sorted_run().spill(common.value, partitions).to_batches()


def _merge_pass(
    runs: DataFrame, common: Broadcast, lanes: int, partitions: int
) -> DataFrame:
    """Merge runs and split them into more partitions. Each input partition is salted ``lanes`` ways by source task."""

    def merge_and_spill(group: pa.Table) -> pa.Table:
        spilled = Run.merged(group).spill(common.value, partitions)
        return spilled.append_column("lane", pa.repeat(group["lane"][0], len(spilled)))

    grouped = runs.withColumn("lane", F.col("lane") % lanes).groupBy(
        "partition", "lane"
    )
    return grouped.applyInArrow(merge_and_spill, f"{_RUNS_SCHEMA}, lane long")


def count_phrases(
    docs: DataFrame, word_counts: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return ``(lang, phrase, count)`` for all candidate phrases, given ``(lang, word, count)`` rows."""
    initialize_workers(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    total_words = word_counts.agg(F.sum("count")).first()[0] or 0
    target_partitions = max(
        math.ceil(total_words / settings.partition_words), sc.defaultParallelism, 2
    )
    n_passes = math.ceil(math.log(target_partitions, settings.fan_out))
    fan_out = math.ceil(target_partitions ** (1 / n_passes))

    is_common = F.col("count") > max(
        total_words / target_partitions / 4, total_words / MAX_COMMON_WORDS
    )
    common_words = (
        word_counts.filter(is_common)
        .select(F.concat_ws(" ", "lang", "word").cast("binary"))
        .toArrow()[0]
    )
    common = sc.broadcast(np.sort(_hash_words(common_words.combine_chunks())))

    runs = (
        docs.select("lang", sanitize_text("text").alias("text"))
        .mapInArrow(
            partial(
                _count_and_spill, common=common, partitions=fan_out, settings=settings
            ),
            _RUNS_SCHEMA,
        )
        .withColumn("lane", F.spark_partition_id().cast("long"))
    )
    for pass_index in range(1, n_passes):
        runs = _merge_pass(
            runs,
            common,
            lanes=fan_out ** (n_passes - pass_index),
            partitions=fan_out ** (pass_index + 1),
        )
    return (
        runs.groupBy("partition")
        .applyInArrow(
            lambda group: Run.merged(group).frequent_phrases(
                common.value, settings.min_count
            ),
            _COUNTS_SCHEMA,
        )
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= settings.min_count)
    )


# Scoring


def _subphrase(start: int, end: int) -> Column:
    return F.array_join(F.slice("words", start + 1, end - start), " ")


def _drop_nested_phrases(candidates: DataFrame, settings: MiningSettings) -> DataFrame:
    """Drop a candidate if a longer phrase containing it has at least ``nested_percent`` percent of its count.

    The highest containing-phrase count is aggregated before the join, so common subphrases do not become hot keys.
    """
    size = F.size("words")
    max_words = settings.max_words
    spans = [
        (start, end)
        for start in range(max_words)
        for end in range(start + 2, max_words + 1)
    ]
    subphrases = [
        F.when((size >= end) & (size > end - start), _subphrase(start, end))
        for start, end in spans
    ]
    superphrase_counts = (
        candidates.select("lang", "a", F.explode(F.array(*subphrases)).alias("phrase"))
        .filter(F.isnotnull("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("host"))
    )
    is_standalone = F.isnull("host") | (
        100 * F.col("host") < settings.nested_percent * F.col("a")
    )
    return (
        candidates.join(superphrase_counts, ["lang", "phrase"], "left")
        .filter(is_standalone)
        .drop("host")
    )


def _score_weakest_splits(
    candidates: DataFrame, subphrase_counts: DataFrame, settings: MiningSettings
) -> DataFrame:
    """Return ``l``, ``r`` and ``score`` for each candidate's lowest-scoring split.

    Common words appear in many candidates, so the lookup join is salted to avoid skew.
    """
    splits = range(1, settings.max_words)
    sides = {f"l{i}": _subphrase(0, i) for i in splits} | {
        f"r{i}": _subphrase(i, settings.max_words) for i in splits
    }
    subphrases = (
        candidates.withColumns(sides)
        .unpivot(["lang", "phrase", "a"], list(sides), "side", "part")
        .filter((F.col("part") != "") & (F.col("part") != F.col("phrase")))
    )
    split_counts = (
        salted_join(
            subphrases,
            subphrase_counts,
            ["lang", "part"],
            "inner",
            spread_by=["phrase"],
        )
        .groupBy("lang", "phrase")
        .agg(
            F.max("a").alias("a"),
            *(
                F.max(F.when(F.col("side") == side, F.col("f"))).alias(side)
                for side in sides
            ),
        )
    )

    def score_split(split: int) -> Column:
        left = F.col(f"l{split}")
        right = F.col(f"r{split}")
        score = floor_ratio([F.lit(SCORE_SCALE), F.col("a"), F.col("a")], [left, right])
        fields = (
            score.alias("score"),
            F.lit(split).alias("cut"),
            left.alias("l"),
            right.alias("r"),
        )
        return F.when(right.isNotNull(), F.struct(*fields))

    weakest_split = F.array_min(F.array(*map(score_split, splits))).alias("lowest")
    return split_counts.select("lang", "phrase", "a", weakest_split).select(
        "lang", "phrase", "a", "lowest.*"
    )


def _top_n_per_group(scored: DataFrame, n: int, *groups: Column | str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
    )
    return scored.withColumn("rank", rank).filter(F.col("rank") <= n)


def mine_collocations(
    docs: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return each language's top phrases as ``(lang, rank, phrase, a, l, r, n, score)`` from ``(text, lang)`` rows.

    Texts are ASCII-lowercased, split into segments at ``SEGMENT_DELIMITERS``, and tokenized on spaces and tabs. ``a``
    is the phrase count within segments, including overlaps, and ``n`` is the language's total word count. A split into
    two subphrases with counts ``l`` and ``r`` scores exactly ``SCORE_SCALE * a**2 // (l * r)``. The lowest-scoring
    split is used, or the first on a tie. Ranks start at 1, ordered by score and ``a`` descending and then by the
    phrase's UTF-8 bytes.

    Null text is treated as empty, and a null language as ``UNKNOWN_LANGUAGE``. Texts are never truncated, and rows are
    not deduplicated. Empty input and languages without candidates yield no rows. Other columns are ignored.
    """
    docs = docs.select(
        F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        "text",
    )
    word_counts = materialize(
        count_words(docs, ["lang"], _TRANSLATION_TABLE).drop("documents"), "word-counts"
    )
    phrases = materialize(count_phrases(docs, word_counts, settings), "phrase-counts")

    candidates = phrases.select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    subphrase_counts = (
        word_counts.filter(F.col("count") >= settings.min_count)
        .union(phrases)
        .toDF("lang", "part", "f")
    )
    # Compressed size underestimates in-memory size, so hint a sort-merge join to prevent a broadcast.
    standalone_phrases = materialize(
        _drop_nested_phrases(candidates.hint("merge"), settings), "free-phrases"
    )
    scored = _score_weakest_splits(
        standalone_phrases, subphrase_counts.hint("merge"), settings
    )

    # Take the top N per salt bucket first, so that no single task ranks all phrases of a language.
    salt = F.pmod(
        F.hash("phrase"), F.lit(docs.sparkSession.sparkContext.defaultParallelism)
    )
    ranked = _top_n_per_group(
        _top_n_per_group(scored, settings.top, "lang", salt), settings.top, "lang"
    )
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def phrase_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents table and return the top 2,000 two- or three-word collocations per language."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    return mine_collocations(docs)
